"""Writing turns as one training text with a loss mask, and reading both back. Uses built-in functions only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its role, ``separator``, its text, ``end`` and a line feed.

    No text can fake a turn: wherever it holds ``start`` or ``end``, a backslash is put after the first character,
    and its own backslashes are doubled. Roles are percent-encoded. Both steps can be undone exactly.
    """

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>"

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in (self.start, self.end)):
            raise ValueError(
                "start and end need at least two characters and no backslash"
            )
        before_text = self.start + self.separator
        if self.end in before_text or any(
            self.end.endswith(self.end[:size]) for size in range(1, len(self.end))
        ):
            raise ValueError(
                "end must not overlap itself or be part of the other markers"
            )
        stand_out = all(
            re.match(r"[^\w.*+%-]", marker) for marker in (self.separator, self.end)
        )
        if self.end[0] in self.separator or not stand_out:
            raise ValueError(
                "separator and end must differ, and begin with characters that no encoded role has"
            )

    def escape(self, text: Column) -> Column:
        """``text`` without any control string."""
        return regexp_replace(
            text, rf"(?s)(?=\\|\Q{self.start}\E|\Q{self.end}\E).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The turns that a formatted text was made from."""

        def turn(written: Column) -> Column:
            role = substring_index(
                substr(written, lit(len(self.start) + 1)), self.separator, 1
            )
            text = substr(
                written, length(role) + len(self.start) + len(self.separator) + 1
            )
            return struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(array_remove(split(formatted, rf"\Q{self.end}\E\n"), ""), turn)

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, as it was before escaping."""
        starts = loss_spans["start"]
        ends = loss_spans["end"]
        texts = zip_with(
            starts, ends, lambda start, end: substr(formatted, start + 1, end - start)
        )
        return array_join(transform(texts, self.unescape), "")


CHATML = ChatTemplate(start="<|im_start|>", separator="\n", end="<|im_end|>")


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Add the ``formatted`` text of each row's canonical ``turns``, and the ``loss_spans`` to train on.

    A span covers the text of one turn of a trained role, without its markers, and runs from ``start`` to before
    ``end`` in code points. No turns give the empty text, and null turns give nulls. The texts of consecutive parts
    of a conversation can simply be joined. Columns that have the name of an added one are replaced.
    """
    closing = template.end + "\n"

    def written(turn: Column) -> Column:
        opening = concat(
            lit(template.start), url_encode(turn["role"]), lit(template.separator)
        )
        is_trained = turn["role"].isin(list(trained_roles))
        return struct(
            opening.alias("opening"),
            template.escape(turn["text"]).alias("text"),
            is_trained.alias("loss"),
        )

    def advance(done: Column, turn: Column) -> Column:
        start = done["offset"] + length(turn["opening"])
        span = struct(start.alias("start"), (start + length(turn["text"])).alias("end"))
        spans = when(turn["loss"], concat(done["spans"], array(span))).otherwise(
            done["spans"]
        )
        return struct(
            (span["end"] + len(closing)).alias("offset"), spans.alias("spans")
        )

    # Until the last step, ``formatted`` holds the written turns one by one.
    nothing = struct(
        lit(0).alias("offset"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    texts = transform(
        "formatted", lambda turn: concat(turn["opening"], turn["text"], lit(closing))
    )
    return chats.withColumn("formatted", transform("turns", written)).withColumns(
        {
            "formatted": array_join(texts, ""),
            "loss_spans": aggregate("formatted", nothing, advance)["spans"],
        }
    )
