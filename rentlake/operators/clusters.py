"""Entity clusters: adverts that denote the same property, and suburb
spellings that denote the same suburb."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.graph import connected_components, with_component_sizes
from rentlake.session import stored

LONG_DESCRIPTION = 200


def advert_links(lines: DataFrame, min_description: int = LONG_DESCRIPTION) -> DataFrame:
    """(advert id, key) pairs: the URL without its query string, and any
    description of at least ``min_description`` characters (by digest)."""
    url_key = F.when(F.col("url").isNotNull(), F.concat(F.lit("u:"), F.substring_index(F.col("url"), "?", 1)))
    desc_key = F.when(
        F.length("description") >= min_description, F.concat(F.lit("d:"), F.sha2(F.col("description"), 256))
    )
    keyed = lines.select(F.col("listingId").alias("id"), F.explode(F.array(url_key, desc_key)).alias("key"))
    return keyed.where(F.col("key").isNotNull())


def advert_clusters(lines: DataFrame) -> DataFrame:
    """Every advert id with its cluster (least id of its component) and the
    cluster's size."""
    nodes = lines.select(F.col("listingId").alias("id"))
    labels = with_component_sizes(connected_components(nodes, advert_links(lines)))
    return labels.select(
        F.col("id").alias("listingId"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").cast("bigint").alias("cluster_size"),
    )


def spelling_key(c) -> "F.Column":
    """A suburb spelling reduced for comparison: lower-case letters and digits."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")


# A spelling folds into another only if that one has at least this many
# times its rows: typos are rare renderings of a common name.
TYPO_FREQUENCY_RATIO = 2


def word_initials(c) -> "F.Column":
    """First letter of every word, lower-cased ('South Harrow Heights' -> 'shh')."""
    return F.lower(F.regexp_replace(c, r"(?U)\b(\w)\w*|\W", "$1"))


def locality_fuzzy_clusters(silver: DataFrame) -> DataFrame:
    """Cluster misspelt suburb names within a state under their most frequent
    spelling.

    Names that differ only in case, spaces, hyphens or other marks are the
    same name.  A typo here is one dropped or added character, or two swapped characters,
    that keeps every word's first letter; the misspelt form must also be at
    most half as common as the form it folds into.  Substitutions are not
    treated as typos, since suburb names that differ by one letter
    ('Harrowvale', 'Tarrowvale'; '-dale', '-vale') are usually different
    suburbs.  Candidate pairs come from a deletion neighbourhood: each reduced
    name and every copy of it with one character deleted are join keys, so
    names meet only if they share such a variant -- never all pairs of a
    state.  Links point from the rarer spelling to the commoner one and are
    closed transitively.
    """
    names = stored(
        silver.where(F.col("state").isNotNull() & F.col("locality").isNotNull())
        .groupBy("state", "locality")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("reduced", spelling_key(F.col("locality")))
        .withColumn("initials", word_initials(F.col("locality")))
        .withColumn("node", F.concat_ws("\u0001", "state", "locality")),
        "locality-names",
    )
    n = F.length("reduced")
    deletions = F.transform(
        F.sequence(F.lit(0), n),
        lambda i: F.when(i == 0, F.col("reduced")).otherwise(
            F.concat(F.substring(F.col("reduced"), F.lit(1), i - 1), F.substring(F.col("reduced"), i + 1, n))
        ),
    )
    variants = names.where(n > 0).select(
        "state", "node", "reduced", "initials", "rows", F.explode(F.array_distinct(deletions)).alias("variant")
    )
    a, b = variants.alias("a"), variants.alias("b")
    same_initials = F.col("a.initials") == F.col("b.initials")
    much_rarer = F.col("b.rows") >= F.col("a.rows") * F.lit(TYPO_FREQUENCY_RATIO)
    pairs = (
        a.join(b, (F.col("a.state") == F.col("b.state")) & (F.col("a.variant") == F.col("b.variant")))
        .where(F.col("a.node") != F.col("b.node"))
        .where((F.col("a.reduced") == F.col("b.reduced")) | (same_initials & much_rarer))
        .select(
            F.col("a.node").alias("rare"),
            F.col("b.node").alias("common"),
            F.col("a.reduced").alias("r1"),
            F.col("b.reduced").alias("r2"),
        )
        .distinct()
    )
    same_length = F.length("r1") == F.length("r2")
    one_indel = (F.abs(F.length("r1") - F.length("r2")) == 1) & (F.levenshtein("r1", "r2") == 1)
    swapped = (
        same_length
        & (F.levenshtein("r1", "r2") == 2)
        & (F.array_sort(F.split("r1", "")) == F.array_sort(F.split("r2", "")))
    )
    typos = pairs.where((F.col("r1") == F.col("r2")) | one_indel | swapped)
    key = F.concat(F.lit("t:"), "rare", F.lit("|"), "common")
    links = typos.select(F.col("rare").alias("id"), key.alias("key")).unionByName(
        typos.select(F.col("common").alias("id"), key.alias("key"))
    )
    labels = connected_components(names.select(F.col("node").alias("id")), links)
    clustered = names.join(labels.withColumnRenamed("id", "node"), "node")
    canonical = clustered.groupBy("component").agg(
        F.min(F.struct(F.negative("rows").alias("neg"), F.col("locality").alias("name")))["name"].alias("canonical_locality"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("cluster_rows"),
    )
    return clustered.join(canonical, "component").select(
        "state",
        "locality",
        "canonical_locality",
        F.col("spellings").cast("bigint"),
        F.col("rows").cast("bigint"),
        F.col("cluster_rows").cast("bigint"),
    )


def cross_posted_adverts(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Advert clusters of two or more ids, with the agencies that posted
    them: one row per cluster with its size, the number of distinct agencies
    (trimmed, lower-cased names), and the first and last snapshot day on
    which any of its adverts was seen."""
    clusters = advert_clusters(lines).where(F.col("cluster_size") >= 2)
    sightings = lines.select(
        "listingId", "drop_id", F.lower(F.trim("agencyName")).alias("agency")
    ).join(drops.select("drop_id", "snapshot_date"), "drop_id")
    joined = sightings.join(clusters, "listingId")
    agency = F.when(F.col("agency") != F.lit(""), F.col("agency"))
    return joined.groupBy("cluster_id").agg(
        F.max("cluster_size").alias("cluster_size"),
        F.count_distinct(agency).alias("agencies"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
