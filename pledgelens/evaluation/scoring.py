"""Compare known and detected defects as sets keyed by snapshot, id, parcel and rule, using null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pledgelens.functions.numeric import fraction
from pledgelens.functions.sql import project, summarise
from pledgelens.operators.ranking import ascending
from pledgelens.operators.reshape import union_by_name
from pledgelens.operators.skew import null_safe_join, salted_join
from pledgelens.schemas import DEFECT_KEY

MISMATCH_KINDS = ("MISSED", "UNEXPECTED")
MAX_EXAMPLES = 5


def compare_defects(known_df: DataFrame, detected_df: DataFrame) -> DataFrame:
    """Flag each distinct defect with ``is_known`` and ``is_detected``. Uses one aggregation instead of a full join."""
    combined_df = union_by_name(
        [
            project(known_df, *DEFECT_KEY, logged="true"),
            project(detected_df, *DEFECT_KEY, logged="false"),
        ]
    )
    return summarise(
        combined_df,
        DEFECT_KEY,
        is_known="bool_or(logged)",
        is_detected="bool_or(NOT logged)",
    )


def scores(defects_df: DataFrame) -> DataFrame:
    """Compute recall and precision per snapshot and rule from the output of ``compare_defects``."""
    counts_df = summarise(
        defects_df,
        ["snapshot", "rule_id"],
        known="count_if(is_known)",
        detected="count_if(is_detected)",
        correct="count_if(is_known AND is_detected)",
        missed="count_if(NOT is_detected)",
        unexpected="count_if(NOT is_known)",
    )
    return project(
        counts_df,
        "*",
        recall_rate=fraction("correct", "known"),
        precision_rate=fraction("correct", "detected"),
    )


def find_mismatches(defects_df: DataFrame) -> DataFrame:
    """Return the missed and unexpected defects from the output of ``compare_defects``, labelled by ``kind``."""
    kind_expr = "if(is_known, 'MISSED', 'UNEXPECTED') AS kind"
    return defects_df.filter("is_known != is_detected").selectExpr(
        kind_expr, *DEFECT_KEY
    )


def with_totals_and_examples(
    mismatches_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Add counts per kind and rule, and flag the first rows of each kind as examples. Scans the input several times."""
    totals_df = summarise(mismatches_df, ["kind", "rule_id"], _size="count(*)")
    examples_df = union_by_name(
        mismatches_df.filter(f"kind = '{kind}'")
        .orderBy(*ascending(*DEFECT_KEY))
        .limit(max_examples)
        for kind in MISMATCH_KINDS
    )
    joined_df = salted_join(
        mismatches_df, totals_df, ["kind", "rule_id"], sizes=totals_df
    )
    joined_df = null_safe_join(
        joined_df,
        broadcast(project(examples_df, *DEFECT_KEY, chosen="true")),
        DEFECT_KEY,
        "left",
    )
    return project(
        joined_df,
        "kind",
        *DEFECT_KEY,
        rule_total="_size",
        is_example="chosen IS NOT NULL",
    )
