"""Test column masks, row access policies, tags and data shares. All personal data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.frames import MissingColumnsError, create_literal_df
from tallyhouse.functions.masks import mask_email
from tallyhouse.jobs.governance import (
    GovernedReader,
    publish_share,
    read_share,
    store_policies,
    load_policies,
)
from tallyhouse.jobs.provisioning import reset_segment_mapping, build_segment_mapping
from tallyhouse.operators import governance
from tallyhouse.operators.governance import ColumnMask, TablePolicy, Tag
from tallyhouse.plans import AS_OF
from tallyhouse.policies import (
    CUSTOMER_POLICY,
    EMPLOYEE_POLICY,
    SEGMENT_MAPPING_TABLE,
    SEGMENT_POLICY,
)
from tallyhouse.sources.site import Site
from tests.support import assert_rows_equal, inject_failure, make_table_from_tuples

EMPLOYEES = [
    ("Ann", "ann@example.org", "000-00-0001", "XX00", "0000", Decimal(5)),
    ("Bo", *[None] * 5),
]
MASKED_VALUES = ("********", "********", "********", Decimal(0))
SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "automobile", "MACHINERY ", None]


@pytest.fixture
def employees(spark):
    schema = "first_name string, email string, ssn string, iban string, cc string, salary decimal(38,0)"
    return create_literal_df(spark, EMPLOYEES, schema)


@pytest.fixture
def customers(spark):
    return make_table_from_tuples(
        spark, "customer", "c_custkey c_mktsegment", *enumerate(SEGMENTS)
    )


def keys(df) -> list[int]:
    return sorted(row.c_custkey for row in df.collect())


def tag(
    column: str | None, value: str | None, name: str = "SECURITY_CLASSIFICATION"
) -> dict:
    return {"column_name": column, "tag_name": name, "tag_value": value}


def test_email_mask_hides_everything_before_the_last_at_sign(spark):
    cases = {
        "a@b@x.org": "*****@x.org",
        "a\nb@x.org": "*****@x.org",
        "@@": "*****@",
        "@x.org": "@x.org",
        "no": "no",
    }
    emails_df = create_literal_df(spark, [(email,) for email in cases], "email string")
    assert_rows_equal(
        emails_df.select("email", mask_email(col("email"), "CLERK").alias("seen")),
        list(cases.items()),
    )


@pytest.mark.parametrize("role", ["HR_ADMIN", "product_manager"])
def test_exempt_roles_see_unmasked_values(employees, role):
    assert_rows_equal(
        governance.apply_masks(employees, EMPLOYEE_POLICY.masks, role), EMPLOYEES
    )


@pytest.mark.parametrize("role", ["DATA_SCIENCE", "", None])
def test_non_exempt_roles_cannot_read_or_filter_on_unmasked_values(employees, role):
    masked_df = governance.apply_masks(employees, EMPLOYEE_POLICY.masks, role)
    assert masked_df.dtypes == employees.dtypes
    assert_rows_equal(
        masked_df,
        [("Ann", "*****@example.org", *MASKED_VALUES), ("Bo", None, *MASKED_VALUES)],
    )
    assert masked_df.filter(
        "salary > 0 OR ssn = '000-00-0001' OR iban IS NULL"
    ).isEmpty()


def test_unknown_mask_or_missing_column_raises(employees):
    with pytest.raises(ValueError, match="unknown mask"):
        ColumnMask("ssn", "scramble")
    with pytest.raises(MissingColumnsError, match="ssn"):
        governance.apply_masks(
            employees.withColumnRenamed("ssn", "tax_id"), EMPLOYEE_POLICY.masks, "CLERK"
        )


@pytest.mark.parametrize(
    "role, visible",
    [
        ("SALES_ANALYST", [0]),
        ("sales_admin", [0, 1]),
        ("PRODUCT_MANAGER", [*range(6)]),
        ("HR_ADMIN", []),
        (None, []),
    ],
)
def test_row_policy_returns_mapped_segments_without_duplicates(
    spark, customers, role, visible
):
    duplicated_mapping_df = build_segment_mapping(spark).union(
        build_segment_mapping(spark)
    )
    assert (
        keys(
            governance.apply_row_policy(
                customers, SEGMENT_POLICY, duplicated_mapping_df, role
            )
        )
        == visible
    )


def test_governed_reader_applies_stored_policies_and_mapping(
    spark, folder, customers, employees
):
    site = Site(spark, folder)
    site.table("customer").replace(customers)
    site.table("staff").replace(employees)
    with pytest.raises(FileNotFoundError):
        GovernedReader(site)
    store_policies(site, {"customer": CUSTOMER_POLICY})
    store_policies(site, {"staff": EMPLOYEE_POLICY})
    assert load_policies(site) == {
        "customer": CUSTOMER_POLICY,
        "staff": EMPLOYEE_POLICY,
    }

    reader = GovernedReader(site)
    reset_segment_mapping(site)
    assert keys(reader.read_as("customer", "SALES_ANALYST")) == [0]
    reset_segment_mapping(site, {"SALES_ANALYST": ["FURNITURE"]})
    assert keys(reader.read_as("customer", "SALES_ANALYST")) == [2]
    assert reader.read_as("staff", "SALES_ANALYST").filter("salary > 0").isEmpty()
    assert_rows_equal(site.read("staff"), EMPLOYEES)


@pytest.mark.parametrize(
    "name, value", [("security_classification", "secret"), ("colour", "public")]
)
def test_only_allowed_tags_can_be_stored(spark, folder, name, value):
    with pytest.raises(ValueError, match="not an allowed value"):
        store_policies(
            Site(spark, folder), {"staff": TablePolicy(tags=[Tag("ssn", name, value)])}
        )


def test_republishing_share_removes_revoked_rows_and_tables(spark, folder, customers):
    tables = {
        "customer": customers,
        "extra": spark.range(3),
        SEGMENT_MAPPING_TABLE: build_segment_mapping(spark),
    }
    publish_share(
        tables,
        {"customer": CUSTOMER_POLICY},
        ["customer", "extra"],
        "SALES_ADMIN",
        folder,
    )
    publish_share(
        tables, {"customer": CUSTOMER_POLICY}, ["customer"], "SALES_ANALYST", folder
    )
    all_files_df = (
        spark.read.schema(customers.schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
    assert keys(all_files_df) == [0]
    assert {name: keys(df) for name, df in read_share(spark, folder).items()} == {
        "customer": [0]
    }


def test_failed_publish_leaves_previous_share_intact(spark, folder):
    publish_share(
        {"a": spark.range(1), "b": spark.range(2)}, {}, ["a", "b"], "ANYONE", folder
    )
    with pytest.raises(Exception, match="stopped"):
        publish_share(
            {"a": spark.range(5), "b": inject_failure(spark.range(5), "id", 3)},
            {},
            ["a", "b"],
            "ANYONE",
            folder,
        )
    assert {name: df.count() for name, df in read_share(spark, folder).items()} == {
        "a": 1,
        "b": 2,
    }
    publish_share({"c": spark.range(3)}, {}, ["c"], "ANYONE", folder)
    assert (
        spark.read.parquet(folder, recursiveFileLookup=True).count()
        == read_share(spark, folder)["c"].count()
        == 3
    )


def test_payroll_summary_aggregates_after_masking(employees):
    cooks_df = employees.withColumn("occupation", lit("Cook"))
    masked_df = governance.mask_for_roles(
        cooks_df, EMPLOYEE_POLICY.masks, ["HR_ADMIN", "CLERK"]
    )
    summary_df = (
        governance.payroll_summary(masked_df, "reader_role")
        .drop("occupation")
        .orderBy("reader_role")
    )
    assert_rows_equal(
        summary_df,
        [("CLERK", 2, 2, 0, 1, 1), ("HR_ADMIN", 2, 1, 5, 1, 1)],
        ordered=True,
    )


def test_segment_revenue_counts_only_visible_customers_with_orders(spark, customers):
    customers_with_nation_df = customers.withColumn("c_nationkey", lit(7))
    visible_df = governance.apply_row_policy(
        customers_with_nation_df,
        SEGMENT_POLICY,
        build_segment_mapping(spark),
        "SALES_ADMIN",
    )
    orders_df = make_table_from_tuples(
        spark,
        "orders",
        "o_custkey o_totalprice",
        (0, 1.5),
        (0, 2.0),
        (0, None),
        (2, 9.0),
        (None, 9.0),
    )
    revenue_df = governance.segment_revenue(
        visible_df,
        orders_df,
        make_table_from_tuples(spark, "nation", "n_nationkey n_name", (7, "N")),
    )
    assert_rows_equal(revenue_df, [("N", "AUTOMOBILE", 1, 3, 3.5)])


def test_tag_inventory_flags_allowed_values_and_masked_columns(spark):
    tags = [
        tag("A", "public"),
        tag("A", "public"),
        tag("B", "Public"),
        tag(None, None),
        tag("A", "x", "OLD"),
        None,
    ]
    masks = [
        {"column_name": name, "policy_name": policy}
        for name, policy in [("A", "P"), ("B", None), (None, "P")]
    ]
    objects_df = make_table_from_tuples(
        spark,
        "account_objects",
        "object_type object_name allowed_values tags masks deleted_on",
        (
            "TAG",
            "SECURITY_CLASSIFICATION",
            ["public", "public", None],
            None,
            None,
            None,
        ),
        ("TAG", "OLD", ["x"], None, None, AS_OF),
        ("TABLE", "T", None, tags, masks, None),
    )
    assert_rows_equal(
        governance.tag_inventory(objects_df).select(
            "column_name", "tag_value", "is_allowed", "is_masked"
        ),
        [
            ("A", "public", True, True),
            ("B", "Public", False, False),
            (None, None, False, False),
            ("A", "x", False, True),
        ],
    )


def test_lineage_traverses_only_non_deleted_views(spark):
    objects_df = make_table_from_tuples(
        spark,
        "account_objects",
        "object_type object_name depends_on tags deleted_on",
        ("TABLE", "PAY", None, [tag("WAGE", "confidential")], None),
        ("TABLE", "MENU", None, [tag(None, "public")], None),
        ("VIEW", "V1", ["PAY", "MENU", "V2", None], None, None),
        ("VIEW", "V2", ["V1"], None, None),
        ("VIEW", "DROPPED", ["PAY"], None, AS_OF),
        ("STREAM", "CHANGES", ["PAY"], None, None),
        ("VIEW", "V3", ["DROPPED", "CHANGES"], None, None),
    )
    assert_rows_equal(
        governance.sensitive_view_lineage(objects_df),
        [("V1", "PAY", 1), ("V2", "PAY", 2)],
    )
