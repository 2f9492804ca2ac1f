"""Specification-key harmonisation.

Within one product group, keys that never occur on the same variant are taken to be
synonyms ("Size" / "Glove Size"). They form the connected components of the "never
together" graph; every key of a component is renamed to its most frequent member.

Scale: rows are first reduced map-side to their distinct ordered key lists per group (with
row count and lowest variant_id), so the pair and component work depends on the number of
distinct key combinations, never on the number of rows, even for one very large group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.json_text import spaced_json, strict_json, typed_json_map
from vitrine.functions.text import strip_fences, truncate
from vitrine.operators.export import ascii_json, map_json
from vitrine.plans.indexing import checkpointed
from vitrine.session import new_work_dir, prepare
from vitrine.sources.tables import read_table, write_table
from vitrine.sources.variants import decode_map, read_variants

GROUP = "product_group_name"


def parsed_specs(text: Column) -> Column:
    """specifications JSON text -> map in stored key order; NULL, empty or bad text -> {}."""
    return F.coalesce(decode_map(text), F.create_map().cast("map<string,string>"))


def normalized_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("validation_status") == "normalized").select(
        "variant_id", GROUP, "group_description", parsed_specs(F.col("specifications")).alias("specs"))


def key_lists(rows: DataFrame) -> DataFrame:
    """Distinct (group, ordered key list) with row count and lowest variant_id."""
    return rows.groupBy(GROUP, F.map_keys("specs").alias("keys")).agg(
        F.count("*").alias("rows"), F.min("variant_id").alias("first_vid"))


def key_counts(lists: DataFrame) -> DataFrame:
    """Per (group, key): n = rows carrying the key; first_pos = rank of its first appearance."""
    exploded = lists.select(GROUP, "rows", "first_vid", F.posexplode("keys").alias("pos", "spec_key"))
    per_key = exploded.groupBy(GROUP, "spec_key").agg(
        F.sum("rows").alias("n"), F.min(F.struct("first_vid", "pos")).alias("first"))
    w = Window.partitionBy(GROUP).orderBy("first")
    return per_key.select(GROUP, "spec_key", "n", F.row_number().over(w).cast("int").alias("first_pos"))


def exclusive_pairs(lists: DataFrame, counts: DataFrame) -> DataFrame:
    """Key pairs (key_a < key_b) of one group that share no variant.

    Candidates pair the group's distinct keys (an equi-join on the group); pairs that occur
    together in some key list are removed with an anti join.
    """
    a = counts.select(GROUP, F.col("spec_key").alias("key_a"))
    b = counts.select(GROUP, F.col("spec_key").alias("key_b"))
    candidates = a.join(b, GROUP).filter(F.col("key_a") < F.col("key_b"))
    together = lists.select(GROUP, F.explode(F.filter(
        F.flatten(F.transform("keys", lambda x: F.transform("keys", lambda y: F.struct(x.alias("a"), y.alias("b"))))),
        lambda p: p["a"] < p["b"])).alias("p")).select(GROUP, F.col("p.a").alias("key_a"), F.col("p.b").alias("key_b")).distinct()
    return candidates.join(together, [GROUP, "key_a", "key_b"], "left_anti")


def linked_by_absence(key_lists: list[list[str]]) -> dict[str, int]:
    """Keys numbered by cluster: two keys that share no list are linked, and links carry on.

    Links are not built, since their number grows with the square of the keys. The search keeps the keys it has
    not reached yet: from a key it reaches all of those but the ones that the key meets. It starts with the key
    that meets the fewest others, so after one step few keys are left.
    """
    met: dict[str, set[str]] = {}
    for keys in key_lists:
        for key in keys:
            met.setdefault(key, set()).update(keys)
    clusters, left = {}, set(met)
    for start in sorted(met, key=lambda k: len(met[k])):
        if start not in left:
            continue
        left.remove(start)
        number, waiting = len(clusters), [start]
        while waiting:
            key = waiting.pop()
            clusters[key] = number
            waiting += left - met[key]
            left &= met[key]
    return clusters


def key_clusters(lists: DataFrame, counts: DataFrame) -> DataFrame:
    """Connected components of keys that never meet, per group with at least two keys.

    cluster_id is the smallest first_pos in the component; cluster_size its number of keys. A task looks at the
    distinct key lists of whole groups, never at their variants.
    """
    name = lists.schema[GROUP].dataType.simpleString()

    def search(group: pa.Table) -> pa.Table:
        clusters = linked_by_absence(group["keys"].to_pylist())
        names = pa.array([group[GROUP][0].as_py()] * len(clusters), pa.string())
        return pa.table([names, pa.array(clusters.keys(), pa.string()), pa.array(clusters.values(), pa.int32())], names=[GROUP, "spec_key", "cluster"])

    found = lists.select(GROUP, "keys").groupBy(GROUP).applyInArrow(search, f"{GROUP} {name}, spec_key string, cluster int")
    group, cluster = Window.partitionBy(GROUP), Window.partitionBy(GROUP, "cluster")
    return counts.join(found, [GROUP, "spec_key"]).withColumns({
        "_keys": F.count("*").over(group), "cluster_id": F.min("first_pos").over(cluster),
        "cluster_size": F.count("*").over(cluster).cast("int")}).filter("_keys >= 2").drop("_keys", "cluster")


def canonical_renames(clusters: DataFrame) -> DataFrame:
    """old_key -> new_key for non-canonical keys of clusters with more than one key."""
    multi = clusters.filter(F.col("cluster_size") > 1)
    w = Window.partitionBy(GROUP, "cluster_id").orderBy(F.col("n").desc(), F.col("first_pos").asc())
    ranked = multi.withColumn("canon", F.first("spec_key").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return ranked.filter(F.col("spec_key") != F.col("canon")).select(
        GROUP, F.col("spec_key").alias("old_key"), F.col("canon").alias("new_key"))


def saved_key_lists(df: DataFrame) -> DataFrame:
    """The few distinct key lists of the normalized rows, saved so that later steps don't scan the table again."""
    return checkpointed(key_lists(normalized_rows(df)))


def analyse(df: DataFrame) -> dict[str, DataFrame]:
    lists = saved_key_lists(df)
    counts = key_counts(lists)
    clusters = checkpointed(key_clusters(lists, counts))
    return {"lists": lists, "clusters": clusters, "renames": canonical_renames(clusters)}


def specs_json(m: Column) -> Column:
    """Map -> JSON object text in key order, with ', ' and ': ' separators."""
    return map_json(m)


def apply_renames(df: DataFrame, renames: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Rename spec keys of normalized rows by (group, old_key, new_key) and mark them valid.

    Collisions keep the first key's position and the later key's value; values keep their JSON types.
    Only rows where a key was renamed get new specifications text (``fixed``). Renames are looked up
    once per distinct key list, and rows join with the result on their group and key list.
    """
    lists = lists if lists is not None else key_lists(normalized_rows(df))
    old_keys = lists.select(GROUP, "keys", F.explode("keys").alias("old_key"))
    maps = old_keys.join(renames, [GROUP, "old_key"]).groupBy(GROUP, "keys").agg(
        F.map_from_entries(F.collect_list(F.struct("old_key", "new_key"))).alias("rn"))
    normalized = F.col("validation_status") == "normalized"
    text = F.col("specifications")
    joined = df.withColumn("keys", F.when(normalized, F.map_keys(parsed_specs(text)))).join(maps, [GROUP, "keys"], "left")
    hit = F.col("rn").isNotNull()
    renamed = F.transform_keys(typed_json_map(text), lambda k, v: F.coalesce(F.try_element_at(F.col("rn"), k), k))
    return joined.withColumns({
        "specifications": F.when(hit, ascii_json(spaced_json(F.to_json(renamed)))).otherwise(text),
        "fixed": hit,
        "validation_notes": F.when(normalized, F.lit(None).cast("string")).otherwise(F.col("validation_notes")),
        "validation_status": F.when(normalized, F.lit("valid")).otherwise(F.col("validation_status")),
    }).drop("rn", "keys")


def _variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_variants(spark, base_dir)


def spec_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return key_counts(saved_key_lists(_variants(spark, base_dir)))


def spec_key_pairs_exclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    lists = saved_key_lists(_variants(spark, base_dir))
    return exclusive_pairs(lists, key_counts(lists))


def spec_key_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return analyse(_variants(spark, base_dir))["clusters"].select(GROUP, "spec_key", "cluster_id", "cluster_size")


def spec_key_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return analyse(_variants(spark, base_dir))["renames"]


def harmonize(df: DataFrame) -> DataFrame:
    """The harmonisation job over a variant table: all rows, renamed where needed."""
    parts = analyse(df)
    return apply_renames(df, parts["renames"], parts["lists"])


def harmonize_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the harmonised variant table, and return what became of each row's specifications."""
    prepare(spark)
    out = write_table(harmonize(_variants(spark, base_dir)), f"{new_work_dir(spark, 'harmonize')}/variants")
    return out.select("variant_id", GROUP, "specifications", "validation_status", "validation_notes", "fixed")


def metrics(df: DataFrame, harmonized: DataFrame) -> DataFrame:
    """groups and products seen (normalized rows), and rows whose specifications were fixed."""
    seen = df.filter(F.col("validation_status") == "normalized").agg(
        F.count_distinct(GROUP).alias("groups"), F.count("*").alias("products"))
    fixed = harmonized.agg(F.count_if("fixed").alias("specs_fixed"))
    # Both sides are single-row global aggregates; joining them on a constant key is a
    # one-row broadcast.
    return seen.withColumn("_k", F.lit(1)).join(F.broadcast(fixed.withColumn("_k", F.lit(1))), "_k").drop("_k")


def harmonize_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = _variants(spark, base_dir)
    return metrics(df, harmonize(df))


# --- model-supplied rename maps ------------------------------------------------------------

def answer_renames(answers: DataFrame) -> DataFrame:
    """Latest usable answer per group -> (group, old_key, new_key) where old != new.

    The answer text is fence-stripped and must be a JSON object whose values are strings;
    groups whose latest answer is unusable are listed with ``usable`` false.
    """
    latest = answers.groupBy(GROUP).agg(F.max_by("content", F.struct("answered_at", "answer_id")).alias("content"))
    text = strict_json(strip_fences(F.col("content")))
    typed = F.from_json(F.when(text.startswith("{"), text), "map<string,variant>")
    texts = F.forall(F.map_values(typed), lambda v: F.schema_of_variant(v) == "STRING")
    usable = F.coalesce(texts, F.lit(False))
    return latest.select(GROUP, usable.alias("usable"), F.when(usable, F.from_json(text, "map<string,string>")).alias("m"))


def harmonize_answers(df: DataFrame, answers: DataFrame) -> DataFrame:
    parts = analyse(df)
    touched = parts["clusters"].filter(F.col("cluster_size") > 1).select(GROUP).distinct()
    ans = answer_renames(answers).join(touched, GROUP, "left_semi")
    use_answer = ans.filter("usable").select(GROUP)
    from_answer = ans.filter("usable").select(GROUP, F.explode("m").alias("old_key", "new_key")).filter(
        F.col("old_key") != F.col("new_key"))
    from_rule = parts["renames"].join(use_answer, GROUP, "left_anti")
    renames = from_answer.unionByName(from_rule)
    source = touched.join(use_answer.withColumn("_a", F.lit(True)), GROUP, "left").select(
        GROUP, F.when(F.col("_a"), F.lit("answer")).otherwise(F.lit("rule")).alias("rename_source"))
    return apply_renames(df, renames, parts["lists"]).join(source, GROUP, "left")


def harmonize_with_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    df = _variants(spark, base_dir)
    answers = read_table(spark, base_dir, "key_answers", ["answer_id", GROUP, "answered_at", "content"])
    return harmonize_answers(df, answers).select("variant_id", "specifications", "validation_status", "rename_source")


def conflict_report(df: DataFrame) -> DataFrame:
    """Per key of a multi-key cluster: n, first five values (variant_id order), description.

    The top-five window is a row_number filter, which Spark evaluates map-side as a group
    limit before the shuffle, so a huge group ships at most five rows per key and task.
    """
    rows = normalized_rows(df)
    conflict = analyse(df)["clusters"].filter(F.col("cluster_size") > 1).select(GROUP, "spec_key", "cluster_id", "n")
    values = rows.select("variant_id", GROUP, F.explode("specs").alias("spec_key", "value"))
    w = Window.partitionBy(GROUP, "spec_key").orderBy("variant_id")
    # The limit comes straight after the exchange it needs, so Spark also applies it on the
    # map side; only then are the rows narrowed to conflicting keys.
    first5 = values.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 5).join(
        conflict.select(GROUP, "spec_key"), [GROUP, "spec_key"], "left_semi")
    samples = first5.groupBy(GROUP, "spec_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "value"))), lambda s: s["value"]).alias("samples"))
    desc_ok = F.col("group_description").isNotNull() & (F.col("group_description") != "")
    desc = rows.groupBy(GROUP).agg(
        F.min_by(F.when(desc_ok, F.col("group_description")), F.when(desc_ok, F.col("variant_id"))).alias("description"))
    return (conflict.join(samples, [GROUP, "spec_key"], "left").join(desc, GROUP, "left")
            .select(GROUP, "spec_key", "cluster_id", "n", "samples", truncate(F.col("description"), 200).alias("description")))


def spec_conflict_report(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return conflict_report(_variants(spark, base_dir))


# Reference SQL (DuckDB over the stored tables) for key counts and exclusive key pairs.
_NORMALIZED_KEYS_SQL = """
r AS (SELECT variant_id, product_group_name AS g,
             CASE WHEN coalesce(CASE WHEN json_valid(specifications) THEN json_type(specifications) = 'OBJECT' END,
                                false) THEN json_keys(specifications) ELSE []::VARCHAR[] END AS keys
      FROM catalog_variants WHERE validation_status = 'normalized'),
e AS (SELECT g, variant_id, unnest(keys) AS k, generate_subscripts(keys, 1) AS p FROM r),
c AS (SELECT g, k, count(*) AS n, min(occ) AS first_occ
      FROM (SELECT *, row_number() OVER (PARTITION BY g ORDER BY variant_id, p) AS occ FROM e) GROUP BY g, k)
"""

SPEC_KEY_COUNTS_SQL = f"""
WITH {_NORMALIZED_KEYS_SQL}
SELECT g AS product_group_name, k AS spec_key, n,
       CAST(row_number() OVER (PARTITION BY g ORDER BY first_occ) AS INTEGER) AS first_pos
FROM c
"""

SPEC_KEY_PAIRS_EXCLUSIVE_SQL = f"""
WITH {_NORMALIZED_KEYS_SQL}
SELECT a.g AS product_group_name, a.k AS key_a, b.k AS key_b FROM c a JOIN c b ON a.g = b.g AND a.k < b.k
EXCEPT
SELECT DISTINCT x.g, x.k, y.k FROM e x JOIN e y ON x.g = y.g AND x.variant_id = y.variant_id AND x.k < y.k
"""

# Components by reachability: every key collects the first_pos of every key it can reach
# through exclusive pairs; the smallest one is its cluster id.
SPEC_KEY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NORMALIZED_KEYS_SQL},
cnt AS (SELECT g, k, row_number() OVER (PARTITION BY g ORDER BY first_occ) AS first_pos FROM c),
pairs AS (SELECT a.g, a.k AS a, b.k AS b FROM c a JOIN c b ON a.g = b.g AND a.k < b.k
          EXCEPT
          SELECT DISTINCT x.g, x.k, y.k FROM e x JOIN e y ON x.g = y.g AND x.variant_id = y.variant_id AND x.k < y.k),
edges AS (SELECT g, a, b FROM pairs UNION ALL SELECT g, b, a FROM pairs),
reach(g, k, label) AS (SELECT g, k, first_pos FROM cnt
                       UNION
                       SELECT x.g, x.b, r.label FROM reach r JOIN edges x ON r.g = x.g AND r.k = x.a),
lab AS (SELECT g, k, min(label) AS cluster_id FROM reach GROUP BY g, k),
multi AS (SELECT g FROM cnt GROUP BY g HAVING count(*) >= 2)
SELECT l.g AS product_group_name, l.k AS spec_key, CAST(l.cluster_id AS INTEGER) AS cluster_id,
       CAST(count(*) OVER (PARTITION BY l.g, l.cluster_id) AS INTEGER) AS cluster_size
FROM lab l JOIN multi m ON l.g = m.g
"""

# Rename map: in every cluster of two or more keys, the key with the most rows (then the
# earliest) is canonical and the others are renamed to it.
SPEC_KEY_CANONICAL_SQL = f"""
WITH cl AS ({SPEC_KEY_CLUSTERS_SQL}),
nk AS ({SPEC_KEY_COUNTS_SQL}),
j AS (SELECT cl.product_group_name, cl.spec_key, cl.cluster_id, nk.n, nk.first_pos
      FROM cl JOIN nk USING (product_group_name, spec_key) WHERE cl.cluster_size > 1),
canon AS (SELECT product_group_name, cluster_id, arg_max(spec_key, (n, -first_pos)) AS new_key
          FROM j GROUP BY product_group_name, cluster_id)
SELECT j.product_group_name, j.spec_key AS old_key, canon.new_key
FROM j JOIN canon USING (product_group_name, cluster_id) WHERE j.spec_key <> canon.new_key
"""

HARMONIZE_METRICS_SQL = f"""
WITH rn AS (SELECT product_group_name AS g, list(old_key) AS olds FROM ({SPEC_KEY_CANONICAL_SQL}) GROUP BY 1),
rows AS (SELECT product_group_name AS g,
                CASE WHEN coalesce(CASE WHEN json_valid(specifications) THEN json_type(specifications) = 'OBJECT' END,
                                   false) THEN json_keys(specifications) ELSE []::VARCHAR[] END AS keys
         FROM catalog_variants WHERE validation_status = 'normalized')
SELECT count(DISTINCT g) AS groups, count(*) AS products,
       count(*) FILTER (WHERE len(list_intersect(keys, coalesce(olds, []::VARCHAR[]))) > 0) AS specs_fixed
FROM rows LEFT JOIN rn USING (g)
"""

SPEC_CONFLICT_REPORT_SQL = f"""
WITH cl AS ({SPEC_KEY_CLUSTERS_SQL}),
nk AS ({SPEC_KEY_COUNTS_SQL}),
nr AS (SELECT variant_id, product_group_name, group_description,
              CASE WHEN coalesce(CASE WHEN json_valid(specifications) THEN json_type(specifications) = 'OBJECT' END,
                                 false) THEN specifications ELSE '{{}}' END AS s
       FROM catalog_variants WHERE validation_status = 'normalized'),
kv AS (SELECT nr.variant_id, nr.product_group_name, j.key AS spec_key, j.value ->> '$' AS value FROM nr, json_each(nr.s) AS j),
s5 AS (SELECT product_group_name, spec_key, list(value ORDER BY variant_id) FILTER (WHERE rn <= 5) AS samples
       FROM (SELECT *, row_number() OVER (PARTITION BY product_group_name, spec_key ORDER BY variant_id) AS rn FROM kv)
       GROUP BY ALL),
d AS (SELECT product_group_name, substr(arg_min(group_description, variant_id), 1, 200) AS description
      FROM nr WHERE group_description <> '' GROUP BY 1)
SELECT cl.product_group_name, cl.spec_key, cl.cluster_id, nk.n, s5.samples, d.description
FROM cl JOIN nk USING (product_group_name, spec_key) LEFT JOIN s5 USING (product_group_name, spec_key)
LEFT JOIN d USING (product_group_name)
WHERE cl.cluster_size > 1
"""
