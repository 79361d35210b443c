"""Identity resolution for employees whose employee numbers change over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.billing import MISSING_EMPLOYEE_NUMBER_TOKENS
from ledgerloom.operators.cleaning import clean_records
from ledgerloom.operators.components import label_groups
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.session import materialize


def group_identities(records: DataFrame) -> DataFrame:
    """Return one row per ``workday_id`` with its resolved ``person_id``.

    IDs are linked when they share an ``emp_no_ref``. The ``person_id`` is the smallest ID in each
    connected component.
    """

    def has_employee_number(col_name: str) -> Column:
        return ~F.col(col_name).isin(*MISSING_EMPLOYEE_NUMBER_TOKENS)

    id_pairs = (
        clean_records(records)
        .filter(has_employee_number("workday_id"))
        .select("workday_id", "emp_no_ref")
    )
    id_pairs = materialize(id_pairs.distinct())
    # Linking each ID to the smallest ID with the same number gives the same components as all pairwise edges.
    shared_numbers = (
        id_pairs.filter(has_employee_number("emp_no_ref"))
        .groupBy("emp_no_ref")
        .agg(F.min("workday_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = skew_safe_join(
        id_pairs, shared_numbers, ["emp_no_ref"], "holders", ["workday_id"]
    )
    nodes = (
        id_pairs.select("workday_id").distinct().withColumn("node", F.col("workday_id"))
    )
    components = label_groups(
        nodes, edges.select("workday_id", "first_holder"), "workday_id"
    )
    return components.select(
        "workday_id", F.col("group_id").alias("person_id"), "group_size"
    )
