"""Group linked appraisals into connected components, so each group can be resolved as one case."""

from pyspark.sql import DataFrame

from pledgelens.functions.geo import rounded_point_key
from pledgelens.functions.sql import only_if, project, summarise
from pledgelens.functions.text import is_missing
from pledgelens.operators.components import connected_components, build_edges
from pledgelens.operators.reshape import unpivot
from pledgelens.operators.skew import salted_join
from pledgelens.sources.scratch import spooled
from pledgelens.validation.peers import HAS_ID


def find_linked_groups(appraisals_df: DataFrame, digits: int) -> DataFrame:
    """Link ids transitively by shared parcels or points, and return each id with its group's smallest id and size."""
    locations_df = (
        appraisals_df.selectExpr("appraisal_id", "parcel_id", "latitude", "longitude")
        .distinct()
        .filter(HAS_ID)
    )
    link_keys = {
        "parcel": only_if(
            f"NOT {is_missing('parcel_id')}", "concat('parcel ', parcel_id)"
        ),
        "point": f"concat('point ', {rounded_point_key('latitude', 'longitude', digits)})",
    }
    links_df = spooled(
        unpivot(locations_df, ["appraisal_id"], link_keys, "kind", "link", "STRING")
        .drop("kind")
        .distinct()
    )
    components_df = connected_components(
        build_edges(links_df.filter("link IS NOT NULL"), "appraisal_id", "link")
    )

    ids_df = links_df.select("appraisal_id").distinct()
    grouped_df = project(
        ids_df.join(
            components_df.withColumnRenamed("node", "appraisal_id"),
            "appraisal_id",
            "left",
        ),
        "appraisal_id",
        group_id="coalesce(hub, appraisal_id)",
    )
    group_sizes_df = summarise(
        project(components_df, group_id="hub"), ["group_id"], _size="count(*) + 1"
    )
    joined_df = salted_join(
        grouped_df, group_sizes_df, ["group_id"], sizes=group_sizes_df
    )
    return project(
        joined_df, "appraisal_id", "group_id", group_size="coalesce(_size, 1)"
    )
