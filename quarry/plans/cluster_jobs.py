"""Clustering and vector jobs over ``cluster_points`` and ``start_centres``.

Points are ``(point_id, features array<double>)``; only points with exactly
the centres' dimension and no NULL or NaN element take part in clustering
(others are skipped and counted in the log). Centres are
``(cluster_id, n_points, center)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import vectors as V
from quarry.functions.text import double_text
from quarry.operators import clustering as K
from quarry.operators.ranking import head
from quarry.plans.common import log, materialize, output_or_scratch, save_parsed
from quarry.sources import sinks
from quarry.sources.tables import local_frame, read_table
from quarry.sources.text import lines_under, parse_points, read_lines

DIM = 6
ROUNDS = 5

# Expected results as SQL (DuckDB dialect) for the single-pass clustering queries.
_VALID_POINTS = """
SELECT point_id, features FROM cluster_points
WHERE features IS NOT NULL AND len(features) = 6
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x)))
"""

_SQ_DIST = """(
  (p.features[1] - c.center[1]) * (p.features[1] - c.center[1])
+ (p.features[2] - c.center[2]) * (p.features[2] - c.center[2])
+ (p.features[3] - c.center[3]) * (p.features[3] - c.center[3])
+ (p.features[4] - c.center[4]) * (p.features[4] - c.center[4])
+ (p.features[5] - c.center[5]) * (p.features[5] - c.center[5])
+ (p.features[6] - c.center[6]) * (p.features[6] - c.center[6]))"""

EUCLIDEAN_DISTANCES_SQL = f"""
SELECT p.point_id, c.cluster_id, sqrt({_SQ_DIST}) AS distance
FROM ({_VALID_POINTS}) p, start_centres c
"""

NEAREST_CENTRE_SQL = f"""
SELECT point_id, cluster_id, sqrt(d2) AS distance FROM (
  SELECT p.point_id, c.cluster_id, {_SQ_DIST} AS d2,
         row_number() OVER (PARTITION BY p.point_id ORDER BY {_SQ_DIST}, c.cluster_id) AS rn
  FROM ({_VALID_POINTS}) p, start_centres c) t
WHERE rn = 1
"""

ONE_ROUND_SQL = f"""
SELECT cluster_id, count(*) AS n_points,
       [avg(features[1]), avg(features[2]), avg(features[3]),
        avg(features[4]), avg(features[5]), avg(features[6])] AS center
FROM ({NEAREST_CENTRE_SQL}) a JOIN cluster_points USING (point_id)
GROUP BY cluster_id
"""

WITHIN_SS_SQL = f"""
SELECT c.cluster_id, count(a.point_id) AS n_points, coalesce(sum(a.distance * a.distance), 0.0) AS wss
FROM start_centres c LEFT JOIN ({NEAREST_CENTRE_SQL}) a USING (cluster_id)
GROUP BY c.cluster_id
"""

POINT_LINES_SQL = r"""
WITH l AS (SELECT path, line_no, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS c
           FROM text_files WHERE starts_with(path, 'points/'))
SELECT path, line_no, list_transform(string_split(c, ','), lambda x: CAST(x AS DOUBLE)) AS features
FROM l
WHERE length(c) > 0
  AND list_bool_and(list_transform(string_split(c, ','), lambda x: regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')))
"""

FOLD_POINTS_SQL = f"""
WITH a AS ({NEAREST_CENTRE_SQL}),
m AS (SELECT cluster_id, count(*) AS m,
             sum(features[1]) AS s1, sum(features[2]) AS s2, sum(features[3]) AS s3,
             sum(features[4]) AS s4, sum(features[5]) AS s5, sum(features[6]) AS s6
      FROM a JOIN cluster_points USING (point_id) GROUP BY cluster_id)
SELECT c.cluster_id, c.n_points + coalesce(m.m, 0) AS n_points,
       CASE WHEN m.m IS NULL THEN c.center ELSE
         [(c.n_points * c.center[1] + s1) / (c.n_points + m.m), (c.n_points * c.center[2] + s2) / (c.n_points + m.m),
          (c.n_points * c.center[3] + s3) / (c.n_points + m.m), (c.n_points * c.center[4] + s4) / (c.n_points + m.m),
          (c.n_points * c.center[5] + s5) / (c.n_points + m.m), (c.n_points * c.center[6] + s6) / (c.n_points + m.m)]
       END AS center
FROM start_centres c LEFT JOIN m USING (cluster_id)
"""


def _kmeans_rounds_sql(rounds: int, points_sql: str = _VALID_POINTS, key: str = "point_id") -> str:
    """CTEs ``c0..c<rounds>`` (centres) and ``a1..a<rounds+1>`` (assignments), DuckDB.

    ``points_sql`` selects the points (``features`` plus the key columns in
    ``key``, comma-separated).
    """
    keys = [k.strip() for k in key.split(",")]
    pk = ", ".join(f"p.{k}" for k in keys)
    dist = " + ".join(f"(p.features[{d}] - c.center[{d}]) * (p.features[{d}] - c.center[{d}])" for d in range(1, 7))
    ctes = [f"v AS ({points_sql})",
            "c0 AS (SELECT cluster_id, n_points, center FROM start_centres)"]
    for r in range(1, rounds + 2):
        ctes.append(
            f"a{r} AS (SELECT {key}, cluster_id FROM (SELECT {pk}, c.cluster_id, row_number() OVER "
            f"(PARTITION BY {pk} ORDER BY {dist}, c.cluster_id) AS rn FROM v p, c{r - 1} c) WHERE rn = 1)"
        )
        if r <= rounds:
            mean = ", ".join(f"avg(v.features[{d}])" for d in range(1, 7))
            ctes.append(
                f"c{r} AS (SELECT cluster_id, count(*) AS n_points, [{mean}] AS center "
                f"FROM a{r} JOIN v USING ({key}) GROUP BY cluster_id)"
            )
    return "WITH " + ",\n".join(ctes) + "\n"


KMEANS_LABELS_SQL = _kmeans_rounds_sql(ROUNDS) + f"SELECT point_id, cluster_id FROM a{ROUNDS}"
KMEANS_FINAL_LABELS_SQL = _kmeans_rounds_sql(ROUNDS) + f"SELECT point_id, cluster_id FROM a{ROUNDS + 1}"
KMEANS_HISTORY_SQL = _kmeans_rounds_sql(ROUNDS) + "\nUNION ALL\n".join(
    f"SELECT {r} AS round, cluster_id, n_points, center FROM c{r}" for r in range(1, ROUNDS + 1)
)

TEXT_POINTS_KMEANS_SQL = _kmeans_rounds_sql(
    ROUNDS, f"SELECT path, line_no, features FROM ({POINT_LINES_SQL}) t WHERE len(features) = 6", "path, line_no"
) + f"SELECT path, line_no, cluster_id FROM a{ROUNDS}"

COST_BY_K_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_kmeans_rounds_sql(ROUNDS).replace('FROM start_centres', f'FROM start_centres WHERE cluster_id <= {k}')}"
    f"SELECT {k} AS k, CAST((SELECT count(*) FROM c{ROUNDS}) AS INTEGER) AS n_clusters, sum(d2) AS cost FROM (SELECT p.point_id, min({_SQ_DIST}) AS d2 "
    f"FROM v p, c{ROUNDS} c GROUP BY p.point_id))" for k in range(2, 11))

CENTRE_LINES_SQL = """
SELECT cluster_id, n_points, center,
       CAST(cluster_id AS VARCHAR) || ',' || CAST(n_points AS VARCHAR) || ','
       || array_to_string(list_transform(center, lambda x: CAST(x AS VARCHAR)), ',') AS line
FROM start_centres
"""

VECTOR_ARITHMETIC_SQL = """
WITH c AS (SELECT center FROM start_centres WHERE cluster_id = 1)
SELECT point_id,
       list_transform(features, lambda x: x * 2.5) AS scaled,
       list_transform(features, lambda x: x / 2.0) AS halved,
       CASE WHEN features IS NULL THEN NULL
            WHEN len(features) = 0 THEN c.center
            WHEN len(features) <> len(c.center) THEN NULL
            ELSE list_transform(range(1, len(features) + 1), lambda i: features[i] + c.center[i]) END AS shifted
FROM cluster_points, c
"""

FIRST_TEN_POINTS_SQL = "SELECT point_id, features FROM cluster_points ORDER BY point_id LIMIT 10"


def _points(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cluster_points").select("point_id", "features")


def _centres(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "start_centres").select("cluster_id", "n_points", "center")


def _valid(points: DataFrame, dim: int = DIM) -> DataFrame:
    return K.valid_points(points, dim)


def centre_lines(centres: DataFrame) -> DataFrame:
    """``id,count,c1,...,cd`` text of a centre table."""
    coords = F.array_join(F.transform("center", lambda x: double_text(x)), ",")
    return centres.withColumn(
        "line",
        F.concat_ws(",", F.col("cluster_id").cast("string"), F.col("n_points").cast("string"), coords),
    )


def parse_centre_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """Read ``id,count,c1,...,cd`` lines back into a centre table."""
    parts = F.split(F.col(line), ",", 3)
    coords = F.split(F.get(parts, 2), ",", -1)
    return lines.select(
        F.get(parts, 0).cast("int").alias("cluster_id"),
        F.get(parts, 1).cast("bigint").alias("n_points"),
        F.transform(coords, lambda x: x.cast("double")).alias("center"),
        F.col(line).alias("line"),
    )


def save_centres(spark: SparkSession, centres: list[K.Centre], folder: str) -> None:
    sinks.write_lines(centre_lines(K.centres_frame(spark, centres)), folder)


def save_round_centres(spark: SparkSession, history: list[list[K.Centre]], folder: str) -> None:
    """Write every round's centres in one job, one sub-folder per round (``round=<r>``)."""
    rows = [(r, c.cluster_id, c.n_points, list(c.center)) for r, cs in enumerate(history) for c in cs]
    table = local_frame(spark, rows, "round int, cluster_id int, n_points bigint, center array<double>")
    sinks.write_lines(centre_lines(table), folder, partition_by="round")


def load_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file of a centre folder."""
    return parse_centre_lines(spark.read.text(folder))


# ------------------------------------------------------------------ jobs


def run_kmeans(
    spark: SparkSession,
    points: DataFrame,
    output: str,
    rounds: int = ROUNDS,
    centres: DataFrame | None = None,
    k: int | None = None,
    dim: int | None = None,
    seed: int = 42,
    label_with: str = "previous",
    line: str | None = None,
    id_cols: tuple[str, ...] = ("point_id",),
) -> K.KMeansResult:
    """Whole k-means job.

    Starts from ``centres`` (or ``k`` seeded points of ``dim`` coordinates), runs ``rounds`` rounds,
    writes round r's centres to ``output/centres/round=<r>`` (``round=0``
    holds the start) and the labelled points to ``output/labelled`` as
    ``<input line><TAB><cluster id>``. Points of the wrong length or holding
    NULL or NaN are skipped and counted in the log.
    """
    seeds = None
    if centres is None:
        if k is None or dim is None:
            raise ValueError("give starting centres, or k and the number of coordinates")
        centres = seeds = materialize(K.seed_centres(_valid(points, dim), k, seed, id_cols), f"{output}/seeds")
    start = K.collect_centres(centres)
    dim = len(start[0].center)
    valid = K.valid_points(points, dim)
    result = K.kmeans(valid, start, rounds, dim, label_with=label_with)
    if result.history:
        skipped = points.count() - sum(c.n_points for c in result.history[0])
        log.info("k-means: skipped %d points of the wrong length or holding NULL/NaN", skipped)
    save_round_centres(spark, [start] + result.history, f"{output}/centres")
    text = F.col(line) if line else F.array_join(F.transform("features", lambda x: double_text(x)), ",")
    labelled = result.labels.select(*id_cols, "cluster_id", text.alias("_text"))
    saved = materialize(labelled, f"{output}/labels")
    sinks.write_lines(
        saved.select(F.concat(F.col("_text"), F.lit("\t"), F.col("cluster_id").cast("string")).alias("line")),
        f"{output}/labelled",
    )
    result.labels, result.seeds = saved.drop("_text"), seeds
    return result


def run_kmeans_from_text(spark: SparkSession, points_path: str, output: str, **options) -> K.KMeansResult:
    """``run_kmeans`` over text files with one point per line, labelled by path and line.

    Malformed lines are counted in the log and kept under ``output/points``.
    """
    parsed = parse_points(read_lines(spark, points_path), keep_line=True)
    points = save_parsed(parsed, f"{output}/points", "point scan").valid
    return run_kmeans(spark, points, output, line="line", id_cols=("path", "line_no"), **options)


def kmeans_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Five rounds from the starting centres; label = assignment in round 5."""
    out = output_or_scratch(spark, output, "kmeans")
    result = run_kmeans(spark, _points(spark, tables), out, ROUNDS, _centres(spark, tables))
    return result.labels.select("point_id", "cluster_id")


def kmeans_seeded_job(spark: SparkSession, tables: str, output: str | None = None, k: int = 10,
                      seed: int = 42) -> DataFrame:
    """Five rounds from ``k`` centres drawn from the valid points by a seeded hash."""
    out = output_or_scratch(spark, output, "kmeans-seeded")
    result = run_kmeans(spark, _points(spark, tables), out, ROUNDS, k=k, dim=DIM, seed=seed)
    return result.labels.select("point_id", "cluster_id")


def kmeans_final_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Five rounds; label = nearest centre among round 5's centres."""
    start = K.collect_centres(_centres(spark, tables))
    result = K.kmeans(_valid(_points(spark, tables)), start, ROUNDS, DIM, label_with="final")
    return result.labels.select("point_id", "cluster_id")


def kmeans_round_history(spark: SparkSession, tables: str) -> DataFrame:
    """Centres after each of five rounds: ``(round, cluster_id, n_points, center)``."""
    start = K.collect_centres(_centres(spark, tables))
    result = K.kmeans(_valid(_points(spark, tables)), start, ROUNDS, DIM)
    rows = [
        (r, c.cluster_id, c.n_points, list(c.center))
        for r, cs in enumerate(result.history, start=1)
        for c in cs
    ]
    return local_frame(spark, rows, "round int, cluster_id int, n_points bigint, center array<double>")


def kmeans_converge(spark: SparkSession, tables: str, max_rounds: int = 100) -> DataFrame:
    """Rounds until no assignment changes (at most ``max_rounds``); final labels."""
    start = K.collect_centres(_centres(spark, tables))
    result = K.kmeans(_valid(_points(spark, tables)), start, max_rounds, DIM, until_stable=True)
    log.info("k-means converged after %d rounds; final centres %s", result.rounds, result.final_centres)
    return result.labels.select("point_id", "cluster_id")


def kmeans_seed(spark: SparkSession, tables: str, k: int = 10, seed: int = 42) -> DataFrame:
    """``k`` starting centres drawn from the valid points by a seeded hash."""
    return K.seed_centres(_valid(_points(spark, tables)), k, seed).drop("point_id")


def kmeans_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest starting centre and distance of every valid point."""
    start = K.collect_centres(_centres(spark, tables))
    return K.assign(_valid(_points(spark, tables)), start).select("point_id", "cluster_id", "distance")


def kmeans_round(spark: SparkSession, tables: str) -> DataFrame:
    """One round from the starting centres: new size and mean per cluster."""
    start = K.collect_centres(_centres(spark, tables))
    assigned = K.assign(_valid(_points(spark, tables)), start)
    return K.round_stats(assigned, DIM)


def kmeans_fold_points(spark: SparkSession, tables: str) -> DataFrame:
    """Fold every valid point into its nearest starting centre of known size."""
    centres = _centres(spark, tables)
    start = K.collect_centres(centres)
    assigned = K.assign(_valid(_points(spark, tables)), start)
    return K.fold_in(centres, assigned, DIM)


def kmeans_within_ss(spark: SparkSession, tables: str) -> DataFrame:
    """Members and within-cluster sum of squares of every starting centre."""
    centres = _centres(spark, tables)
    return K.within_ss(_valid(_points(spark, tables)), K.collect_centres(centres), centres)


def centre_table_round_trip(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Save the starting centres as text and read them back."""
    out = output_or_scratch(spark, output, "centres")
    sinks.write_lines(centre_lines(_centres(spark, tables)), f"{out}/cluster-0")
    return load_centres(spark, f"{out}/cluster-0").select("cluster_id", "n_points", "center", "line")


def euclidean_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Distance from every valid point to every starting centre."""
    probes = K.collect_centres(_centres(spark, tables))
    return K.distance_table(_valid(_points(spark, tables)), probes, "euclidean")


def vector_arithmetic(spark: SparkSession, tables: str, factor: float = 2.5, divisor: float = 2.0,
                      centre_id: int = 1) -> DataFrame:
    """Scaled, halved and centre-shifted features of every point."""
    ref = [c for c in K.collect_centres(_centres(spark, tables)) if c.cluster_id == centre_id]
    if not ref:
        raise ValueError(f"no centre {centre_id}")
    c = F.array(*[F.lit(x) for x in ref[0].center])
    f = F.col("features")
    return _points(spark, tables).select(
        "point_id",
        V.scale(f, factor).alias("scaled"),
        V.divide(f, divisor).alias("halved"),
        V.add(f, c).alias("shifted"),
    )


def head_rows(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` points with the smallest ids, unchanged."""
    return head(_points(spark, tables), n, "point_id")


def point_text_scan(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Points parsed from raw ``points/`` text files; malformed lines quarantined."""
    out = output_or_scratch(spark, output, "point-scan")
    parsed = parse_points(lines_under(read_table(spark, tables, "text_files"), "points/"))
    return save_parsed(parsed, out, "point scan").valid


def kmeans_from_text_points(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Five-round k-means over points parsed from text, labelled by path and line."""
    out = output_or_scratch(spark, output, "kmeans-text")
    lines = lines_under(read_table(spark, tables, "text_files"), "points/")
    parsed = parse_points(lines, keep_line=True).valid
    result = run_kmeans(
        spark, parsed, out, ROUNDS, _centres(spark, tables), line="line", id_cols=("path", "line_no")
    )
    return result.labels.select("path", "line_no", "cluster_id")


def kmeans_text_seeded_job(spark: SparkSession, tables: str, output: str | None = None, k: int = 10, seed: int = 42) -> DataFrame:
    """Five-round k-means over point lines from ``k`` of them; ``start_id`` marks these.

    Malformed lines are kept under ``output/points``.
    """
    out = output_or_scratch(spark, output, "kmeans-text-seeded")
    lines = lines_under(read_table(spark, tables, "text_files"), "points/")
    points = save_parsed(parse_points(lines, keep_line=True), f"{out}/points", "point scan").valid
    keys = ("path", "line_no")
    result = run_kmeans(spark, points, out, ROUNDS, k=k, dim=DIM, seed=seed, line="line", id_cols=keys)
    starts = result.seeds.select(*keys, F.col("cluster_id").alias("start_id"))
    return result.labels.join(starts, list(keys), "left").select(*keys, "start_id", "cluster_id")


def kmeans_cost_by_k(spark: SparkSession, tables: str, most: int = 10) -> DataFrame:
    """Centres left and cost after five rounds from the first 2, 3, ... ``most`` starting centres.

    All runs share one pass over the points per round, and a sixth for the final costs.
    """
    centres = K.collect_centres(_centres(spark, tables))
    starts = {k: [c for c in centres if c.cluster_id <= k] for k in range(2, most + 1)}
    history = K.run_rounds(_valid(_points(spark, tables)), starts, ROUNDS + 1, DIM)
    rows = [(k, len(done[ROUNDS - 1].centres), done[ROUNDS].cost) if len(done) > ROUNDS else (k, 0, 0.0) for k, done in history.items()]
    return local_frame(spark, rows, "k int, n_clusters int, cost double")


def cluster_plot_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid point on the plane of greatest variance, with its label of the five-round job."""
    points = _valid(_points(spark, tables))
    labels = K.kmeans(points, K.collect_centres(_centres(spark, tables)), ROUNDS, DIM).labels
    return K.principal_plane(labels, DIM).select("point_id", "x", "y", "cluster_id")
