"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` file or directory per input table. Queries that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference implementations
to verify the results independently.
"""

from datetime import datetime

# Default reference time for lookback windows, used unless the caller passes ``as_of``.
AS_OF = datetime(2025, 6, 18, 12)
