"""Entity resolution for client numbers that are likely to belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom import rules
from policyloom.functions.dates import parse_ymd
from policyloom.functions.text import (
    PHONE_DIGITS,
    clean_email,
    clean_phone,
    clean_tax_id,
    comparable_name,
)
from policyloom.operators.components import (
    connected_components,
    relabel_by_min_vertex,
    build_star_edges,
)
from policyloom.operators.joins import skew_join, union_all, filter_not_null
from policyloom.operators.similarity import find_single_edit_pairs
from policyloom.plans.owners import get_client_numbers
from policyloom.sources.catalog import Sources
from policyloom.sources.scratch import Workspace, materialise


def client_identifiers(sources: Sources) -> DataFrame:
    """Return distinct pairs of `clntnum` and `identifier`, a struct of `type` (mobile, email, tax_id) and `value`."""
    contacts = sources["contact"]
    cleaned_by_type = {
        "mobile": contacts.withColumn("value", clean_phone("rmblphone")).filter(
            f"length(value) = {PHONE_DIGITS}"
        ),
        "email": contacts.filter("contains(rinternet, '@')").withColumn(
            "value", clean_email("rinternet")
        ),
        "tax_id": filter_not_null(
            sources["tax_id"].withColumn("value", clean_tax_id("zpanno")), "value"
        ),
    }
    return union_all(
        df.selectExpr("clntnum", f"struct('{name}' AS type, value) AS identifier")
        for name, df in cleaned_by_type.items()
    ).distinct()


def identity_clusters(
    sources: Sources, max_clients: int = rules.MAX_CLIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Cluster clients transitively by shared identifiers, adding the cluster id (lowest client number) and size.

    Identifiers shared by more than `max_clients` clients are treated as placeholders (e.g. 0000000000) and ignored.
    """
    edges = build_star_edges(
        client_identifiers(sources), "identifier", "clntnum", max_clients
    )
    with Workspace(sources.spark) as workspace:
        clusters = relabel_by_min_vertex(
            connected_components(edges, workspace)
        ).withColumnRenamed("vertex", "clntnum")
        return materialise(
            get_client_numbers(sources)
            .join(clusters, "clntnum", "left")
            .selectExpr(
                "clntnum",
                "coalesce(component, clntnum) AS cluster_id",
                "coalesce(size, 1) AS cluster_size",
            )
        )


def similar_clients(sources: Sources) -> DataFrame:
    """Find all pairs of client numbers with the same birth date and names within an edit distance of 1.

    Names are deduplicated before comparison, and client pairs are generated only for matching names.
    """
    full_name = F.concat(
        comparable_name("lgivname"), F.lit(" "), comparable_name("lsurname")
    )
    clients = sources["client"].select(
        "clntnum", parse_ymd("cltdob").alias("born_on"), full_name.alias("name")
    )
    clients = filter_not_null(clients, "clntnum", "born_on", "name").distinct()
    names = clients.groupBy("born_on", "name").count()
    matches = union_all(
        [
            find_single_edit_pairs(names, "born_on", "name").selectExpr(
                "*", "1 AS edit_distance"
            ),
            names.filter("count > 1").selectExpr(
                "born_on", "name AS text_a", "name AS text_b", "0 AS edit_distance"
            ),
        ]
    )
    for side in "ab":
        side_clients = clients.toDF(f"client_{side}", "born_on", f"text_{side}")
        matches = skew_join(matches, side_clients, ["born_on", f"text_{side}"], "inner")
    return (
        matches.filter(
            "client_a <> client_b AND (edit_distance = 1 OR client_a < client_b)"
        )
        .withColumns(
            {
                "clntnum_a": F.least("client_a", "client_b"),
                "clntnum_b": F.greatest("client_a", "client_b"),
            }
        )
        .groupBy("clntnum_a", "clntnum_b")
        .agg(F.min("edit_distance").alias("edit_distance"))
    )
