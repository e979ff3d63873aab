"""Game sales jobs: cleaning, publisher rankings, yearly reports and roll-ups.

Shared rules of these jobs:

* The year of a release is the calendar year of ``release_date``; rows with a
  NULL date are left out of every year-based report.
* A NULL (or NaN) sales figure counts as 0.  Figures are summed as whole
  cents, so totals are exact and independent of the order of the additions.
* Publisher, console and genre compare exactly (case and trailing spaces
  matter); a NULL key is its own group.  Repeated rows count each time.

Each job has a DataFrame-level function, which takes the sales table, and a
``*_job(spark, data_dir)`` function, which reads ``game_sales`` from a data
folder.  The ``*_SQL`` constants state the same results in SQL over a table
named ``game_sales``; tests run them with DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import in_year_range
from tessera.functions.numeric import cents, from_cents, ratio_pct
from tessera.operators.ranking import best_per_group, top_k, top_k_per_group
from tessera.session import fresh_path, reliable_checkpoint
from tessera.sources.sales_csv import SALES_COLUMNS, read_sales_csv
from tessera.sources.tables import read_table

REGIONS = ["na", "jp", "pal", "other"]
REGION_COLUMNS = [f"{r}_sales" for r in REGIONS]
DEFAULT_YEARS = (2001, 2010)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales table."""
    return read_table(spark, data_dir, "game_sales")


def global_cents() -> F.Column:
    """A row's global sales (sum of the four regions) in cents."""
    return cents("na_sales") + cents("jp_sales") + cents("pal_sales") + cents("other_sales")


def released_in(sales: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Rows released in the inclusive year range; NULL dates are dropped."""
    lo, hi = years
    return sales.where(in_year_range("release_date", lo, hi))


# ---------------------------------------------------------------------------
# Loading and validation


def game_sales_csv_load(spark: SparkSession, csv_path: str, parquet_path: str | None = None) -> DataFrame:
    """Load the pipe-delimited sales file into a typed table stored as Parquet.

    Reads with header, ``|`` separator and the declared ten-column schema,
    writes the typed rows to ``parquet_path`` (a fresh folder below the shared
    folder when not given) and returns the stored table.
    """
    out = parquet_path or fresh_path(spark, "game_sales_typed")
    read_sales_csv(spark, csv_path).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sales_problems(sales: DataFrame) -> DataFrame:
    """All rows with a ``problem`` column naming the first rule they break.

    'negative_sales' when a figure is below 0 or NaN, else 'no_sales' when
    all four are NULL, else 'no_release_date', else NULL.
    """
    negative = None
    for c in REGION_COLUMNS:
        test = F.coalesce((F.col(c) < 0) | F.isnan(c), F.lit(False))
        negative = test if negative is None else negative | test
    no_sales = F.col(REGION_COLUMNS[0]).isNull()
    for c in REGION_COLUMNS[1:]:
        no_sales = no_sales & F.col(c).isNull()
    problem = (F.when(negative, "negative_sales")
               .when(no_sales, "no_sales")
               .when(F.col("release_date").isNull(), "no_release_date"))
    return sales.select(*SALES_COLUMNS, problem.alias("problem"))


def write_validated_sales(flagged: DataFrame, root: str) -> tuple[str, str]:
    """Write clean rows and flagged rows as two tables in one pass over the input.

    The rows are written once, partitioned by status, so ``<root>/status=clean``
    and ``<root>/status=quarantine`` are the two tables (a folder exists when
    its table has rows).
    """
    status = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    flagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(root)
    return f"{root}/status=clean", f"{root}/status=quarantine"


def game_sales_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sales rows into a clean table and a quarantine table.

    Returns every row with its ``problem``, read back from the two tables.
    """
    flagged = sales_problems(load_sales(spark, data_dir))
    root = fresh_path(spark, "game_sales_validation")
    write_validated_sales(flagged, root)
    return spark.read.schema(flagged.schema).parquet(root).drop("status")


GAME_SALES_VALIDATION_SQL = """
SELECT title, console, genre, publisher, developer, na_sales, jp_sales, pal_sales, other_sales,
       release_date,
       CASE WHEN coalesce(na_sales < 0 OR isnan(na_sales), false)
              OR coalesce(jp_sales < 0 OR isnan(jp_sales), false)
              OR coalesce(pal_sales < 0 OR isnan(pal_sales), false)
              OR coalesce(other_sales < 0 OR isnan(other_sales), false) THEN 'negative_sales'
            WHEN na_sales IS NULL AND jp_sales IS NULL AND pal_sales IS NULL AND other_sales IS NULL
              THEN 'no_sales'
            WHEN release_date IS NULL THEN 'no_release_date' END AS problem
FROM game_sales
"""


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Rows occurring more than once with all ten columns equal, with ``copies``."""
    return (sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_sales_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_sales_rows(load_sales(spark, data_dir))


DUPLICATE_SALES_ROWS_SQL = f"""
SELECT {', '.join(SALES_COLUMNS)}, count(*) AS copies
FROM game_sales GROUP BY ALL HAVING count(*) > 1
"""

# SQL fragments shared by the statements below that restate the jobs.
_CENTS = "coalesce(CASE WHEN isnan({c}) THEN NULL ELSE CAST(round({c} * 100) AS BIGINT) END, 0)"
_GLOBAL = " + ".join(_CENTS.format(c=c) for c in REGION_COLUMNS)


def _sql_cents(c: str) -> str:
    return _CENTS.format(c=c)


def _sql_years(lo: int = 2001, hi: int = 2010) -> str:
    return f"release_date >= DATE '{lo}-01-01' AND release_date < DATE '{hi + 1}-01-01'"


def _sql_pct(num: str, den: str) -> str:
    """100 x num / den rounded half away from zero, for integers, in SQL."""
    return (f"CASE WHEN ({den}) <> 0 THEN sign(({num}) * ({den})) * "
            f"((abs({num}) * 20000 + abs({den})) // (abs({den}) * 2)) / 100.0 END")


# ---------------------------------------------------------------------------
# The Japanese best seller and its yearly report


def top_japan_publisher(sales: DataFrame, region: str = "jp_sales", years=DEFAULT_YEARS) -> DataFrame:
    """The publisher with the largest total of ``region`` sales in the years.

    At most one row (publisher, japan_total).  Ties go to the smallest
    publisher in binary order, a NULL publisher after all others.
    """
    totals = (released_in(sales, years).groupBy("publisher")
              .agg(F.sum(cents(region)).alias("total_cents")))
    best = top_k(totals, [("total_cents", True, True), ("publisher", False, True)], 1)
    return best.select("publisher", from_cents("total_cents").alias("japan_total"))


def top_japan_publisher_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_japan_publisher(load_sales(spark, data_dir))


TOP_JAPAN_PUBLISHER_SQL = f"""
SELECT publisher, total / 100.0 AS japan_total FROM (
  SELECT publisher, sum({_sql_cents('jp_sales')}) AS total
  FROM game_sales WHERE {_sql_years()} GROUP BY publisher)
ORDER BY total DESC, publisher ASC NULLS LAST LIMIT 1
"""


def top_publisher_yearly_sales(sales: DataFrame, region: str = "jp_sales", years=DEFAULT_YEARS,
                               console: str = "PS2", zero_fill_console: bool = False) -> DataFrame:
    """Yearly regional, global and one-console totals of the top publisher.

    The publisher is chosen as in :func:`top_japan_publisher`, from the same
    yearly totals that the report shows, so the sales are read once.  A NULL or
    missing winner gives an empty result.  ``ps2_total`` is NULL in a year
    without a row of that console, or 0 with ``zero_fill_console``.
    """
    g = global_cents()
    yearly = (released_in(sales, years).groupBy("publisher", F.year("release_date").alias("year"))
              .agg(F.sum(cents(region)).alias("r"), F.sum(g).alias("g"),
                   F.sum(F.when(F.col("console") == console, g)).alias("c")))
    totals = yearly.groupBy("publisher").agg(F.sum("r").alias("total_cents"),
                                             F.collect_list(F.struct("year", "r", "g", "c")).alias("years"))
    winner = top_k(totals, [("total_cents", True, True), ("publisher", False, True)], 1)
    out = winner.where(F.col("publisher").isNotNull()).select(F.inline("years"))
    console_total = F.coalesce("c", F.lit(0)) if zero_fill_console else F.col("c")
    return (out.select("year", from_cents("r").alias("japan_total"), from_cents("g").alias("global_total"),
                       from_cents(console_total).alias("ps2_total"))
            .orderBy("year"))


def top_publisher_yearly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_publisher_yearly_sales(load_sales(spark, data_dir))


def top_publisher_yearly_sales_csv_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """The yearly report read straight from the pipe-delimited sales file."""
    return top_publisher_yearly_sales(read_sales_csv(spark, csv_path))


TOP_PUBLISHER_YEARLY_SALES_SQL = f"""
WITH r AS (SELECT * FROM game_sales WHERE {_sql_years()}),
     w AS (SELECT publisher FROM (
             SELECT publisher, sum({_sql_cents('jp_sales')}) AS t FROM r GROUP BY publisher)
           ORDER BY t DESC, publisher ASC NULLS LAST LIMIT 1)
SELECT CAST(year(release_date) AS INTEGER) AS year,
       sum({_sql_cents('jp_sales')}) / 100.0 AS japan_total,
       sum({_GLOBAL}) / 100.0 AS global_total,
       sum(CASE WHEN console = 'PS2' THEN {_GLOBAL} END) / 100.0 AS ps2_total
FROM r WHERE publisher = (SELECT publisher FROM w)
GROUP BY 1 ORDER BY 1
"""


# ---------------------------------------------------------------------------
# Publisher totals and rankings


def publisher_region_totals(sales: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Region and global totals and release counts per publisher in the years."""
    aggs = [F.sum(cents(c)).alias(f"{r}_c") for r, c in zip(REGIONS, REGION_COLUMNS)]
    out = released_in(sales, years).groupBy("publisher").agg(
        *aggs, F.sum(global_cents()).alias("g_c"), F.count(F.lit(1)).alias("releases"))
    return out.select("publisher", *[from_cents(f"{r}_c").alias(f"{r}_total") for r in REGIONS],
                      from_cents("g_c").alias("global_total"), "releases")


def publisher_region_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publisher_region_totals(load_sales(spark, data_dir))


PUBLISHER_REGION_TOTALS_SQL = f"""
SELECT publisher,
       {', '.join(f"sum({_sql_cents(c)}) / 100.0 AS {r}_total" for r, c in zip(REGIONS, REGION_COLUMNS))},
       sum({_GLOBAL}) / 100.0 AS global_total, count(*) AS releases
FROM game_sales WHERE {_sql_years()} GROUP BY publisher
"""


def top_publisher_per_region(sales: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """For each region and for global sales, the publisher with the largest total.

    Publisher totals of all five measures come from one aggregation; they
    are unpivoted to (region, publisher, total) and the best row per region
    is taken with a min-by aggregate.
    """
    totals = released_in(sales, years).groupBy("publisher").agg(
        *[F.sum(cents(c)).alias(r) for r, c in zip(REGIONS, REGION_COLUMNS)],
        F.sum(global_cents()).alias("global"))
    long = totals.unpivot("publisher", REGIONS + ["global"], "region", "total_cents")
    best = best_per_group(long, ["region"], [("total_cents", True, True), ("publisher", False, True)],
                          ["publisher", "total_cents"])
    return best.select("region", "publisher", from_cents("total_cents").alias("total"))


def top_publisher_per_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_publisher_per_region(load_sales(spark, data_dir))


TOP_PUBLISHER_PER_REGION_SQL = f"""
WITH t AS (
  SELECT publisher, {', '.join(f"sum({_sql_cents(c)}) AS {r}" for r, c in zip(REGIONS, REGION_COLUMNS))},
         sum({_GLOBAL}) AS "global"
  FROM game_sales WHERE {_sql_years()} GROUP BY publisher),
l AS (UNPIVOT t ON na, jp, pal, other, "global" INTO NAME region VALUE total),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total DESC, publisher ASC NULLS LAST) AS rn
      FROM l)
SELECT region, publisher, total / 100.0 AS total FROM r WHERE rn = 1
"""


def yearly_publisher_totals(sales: DataFrame) -> DataFrame:
    """Global sales in cents and release counts per (publisher, year)."""
    return (sales.where(F.col("release_date").isNotNull())
            .groupBy("publisher", F.year("release_date").alias("year"))
            .agg(F.sum(global_cents()).alias("g_c"), F.count(F.lit(1)).alias("releases")))


def top_publishers_per_year(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling publishers of each release year by global sales."""
    totals = yearly_publisher_totals(sales)
    ranked = top_k_per_group(totals, ["year"], [("g_c", True, True), ("publisher", False, True)], k)
    return ranked.select("year", "rank", "publisher", from_cents("g_c").alias("global_total"))


def top_publishers_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_publishers_per_year(load_sales(spark, data_dir))


TOP_PUBLISHERS_PER_YEAR_SQL = f"""
WITH t AS (SELECT publisher, CAST(year(release_date) AS INTEGER) AS year, sum({_GLOBAL}) AS g
           FROM game_sales WHERE release_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY g DESC, publisher ASC NULLS LAST)
                AS INTEGER) AS rank FROM t)
SELECT year, rank, publisher, g / 100.0 AS global_total FROM r WHERE rank <= 3
"""


def console_yearly_sales(sales: DataFrame) -> DataFrame:
    """Global sales, release count and share of the year per (console, year)."""
    totals = (sales.where(F.col("release_date").isNotNull())
              .groupBy("console", F.year("release_date").alias("year"))
              .agg(F.sum(global_cents()).alias("g_c"), F.count(F.lit(1)).alias("releases")))
    year_total = F.sum("g_c").over(Window.partitionBy("year"))
    return totals.select("console", "year", from_cents("g_c").alias("global_total"), "releases",
                         ratio_pct(F.col("g_c"), year_total).alias("share_pct"))


def console_yearly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return console_yearly_sales(load_sales(spark, data_dir))


CONSOLE_YEARLY_SALES_SQL = f"""
WITH t AS (SELECT console, CAST(year(release_date) AS INTEGER) AS year, sum({_GLOBAL}) AS g,
                  count(*) AS releases
           FROM game_sales WHERE release_date IS NOT NULL GROUP BY ALL),
y AS (SELECT *, sum(g) OVER (PARTITION BY year) AS yt FROM t)
SELECT console, year, g / 100.0 AS global_total, releases, {_sql_pct('g', 'yt')} AS share_pct FROM y
"""


def genre_region_share(sales: DataFrame) -> DataFrame:
    """Each genre's global total and the percent of it sold in each region."""
    totals = sales.groupBy("genre").agg(
        *[F.sum(cents(c)).alias(r) for r, c in zip(REGIONS, REGION_COLUMNS)],
        F.sum(global_cents()).alias("g_c"))
    return totals.select("genre", from_cents("g_c").alias("global_total"),
                         *[ratio_pct(F.col(r), F.col("g_c")).alias(f"{r}_pct") for r in REGIONS])


def genre_region_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_region_share(load_sales(spark, data_dir))


GENRE_REGION_SHARE_SQL = f"""
WITH t AS (SELECT genre, {', '.join(f"sum({_sql_cents(c)}) AS {r}" for r, c in zip(REGIONS, REGION_COLUMNS))},
                  sum({_GLOBAL}) AS g FROM game_sales GROUP BY genre)
SELECT genre, g / 100.0 AS global_total, {', '.join(f"{_sql_pct(r, 'g')} AS {r}_pct" for r in REGIONS)} FROM t
"""


def sales_rollup_publisher_console_year(sales: DataFrame) -> DataFrame:
    """Global sales at four levels: publisher-console-year, publisher-console,
    publisher and grand total.

    ``grouping_id`` tells a subtotal apart from a real NULL key.
    """
    rows = sales.where(F.col("release_date").isNotNull()).select(
        "publisher", "console", F.year("release_date").alias("year"), global_cents().alias("g"))
    rolled = rows.rollup("publisher", "console", "year").agg(
        F.grouping_id().alias("gid"), F.sum("g").alias("g_c"), F.count(F.lit(1)).alias("releases"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "publisher", "console", "year",
                         from_cents("g_c").alias("global_total"), "releases")


def sales_rollup_publisher_console_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rollup_publisher_console_year(load_sales(spark, data_dir))


SALES_ROLLUP_PUBLISHER_CONSOLE_YEAR_SQL = f"""
WITH r AS (SELECT publisher, console, CAST(year(release_date) AS INTEGER) AS year, {_GLOBAL} AS g
           FROM game_sales WHERE release_date IS NOT NULL)
SELECT 0 AS level, publisher, console, year, sum(g) / 100.0 AS global_total, count(*) AS releases
FROM r GROUP BY publisher, console, year
UNION ALL
SELECT 1, publisher, console, NULL, sum(g) / 100.0, count(*) FROM r GROUP BY publisher, console
UNION ALL
SELECT 2, publisher, NULL, NULL, sum(g) / 100.0, count(*) FROM r GROUP BY publisher
UNION ALL
SELECT 3, NULL, NULL, NULL, sum(g) / 100.0, count(*) FROM r HAVING count(*) > 0
"""


def multi_platform_titles(sales: DataFrame) -> DataFrame:
    """Titles on two or more consoles: sorted consoles, first release, publishers."""
    rows = sales.where(F.col("title").isNotNull() & F.col("console").isNotNull())
    out = rows.groupBy("title").agg(
        F.array_sort(F.collect_set("console")).alias("consoles"),
        F.min("release_date").alias("first_release"),
        F.count_distinct("publisher").alias("publishers"))
    return (out.select("title", F.size("consoles").cast("int").alias("n_consoles"), "consoles",
                       "first_release", "publishers")
            .where(F.col("n_consoles") >= 2))


def multi_platform_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_platform_titles(load_sales(spark, data_dir))


MULTI_PLATFORM_TITLES_SQL = """
SELECT title, CAST(count(DISTINCT console) AS INTEGER) AS n_consoles,
       list_sort(list(DISTINCT console)) AS consoles, min(release_date) AS first_release,
       count(DISTINCT publisher) AS publishers
FROM game_sales WHERE title IS NOT NULL AND console IS NOT NULL
GROUP BY title HAVING count(DISTINCT console) >= 2
"""


def publisher_cumulative_sales(sales: DataFrame) -> DataFrame:
    """Each publisher's global sales per year and the running total to that year."""
    totals = yearly_publisher_totals(sales)
    w = Window.partitionBy("publisher").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("publisher", "year", from_cents("g_c").alias("year_total"),
                         from_cents(F.sum("g_c").over(w)).alias("running_total"))


def publisher_cumulative_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publisher_cumulative_sales(load_sales(spark, data_dir))


PUBLISHER_CUMULATIVE_SALES_SQL = f"""
WITH t AS (SELECT publisher, CAST(year(release_date) AS INTEGER) AS year, sum({_GLOBAL}) AS g
           FROM game_sales WHERE release_date IS NOT NULL GROUP BY ALL)
SELECT publisher, year, g / 100.0 AS year_total,
       sum(g) OVER (PARTITION BY publisher ORDER BY year) / 100.0 AS running_total FROM t
"""


def publisher_sales_yoy_change(sales: DataFrame) -> DataFrame:
    """Year-over-year change of each publisher's global sales.

    ``prev_total`` is the total of the calendar year before, NULL when the
    publisher has no row that year.
    """
    totals = yearly_publisher_totals(sales)
    w = Window.partitionBy("publisher").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("g_c").over(w))
    with_prev = totals.select("publisher", "year", "g_c", prev.alias("p_c"))
    return with_prev.select(
        "publisher", "year", from_cents("g_c").alias("year_total"), from_cents("p_c").alias("prev_total"),
        ratio_pct(F.col("g_c") - F.col("p_c"), F.col("p_c")).alias("change_pct"))


def publisher_sales_yoy_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publisher_sales_yoy_change(load_sales(spark, data_dir))


PUBLISHER_SALES_YOY_CHANGE_SQL = f"""
WITH t AS (SELECT publisher, CAST(year(release_date) AS INTEGER) AS year, sum({_GLOBAL}) AS g
           FROM game_sales WHERE release_date IS NOT NULL GROUP BY ALL)
SELECT a.publisher, a.year, a.g / 100.0 AS year_total, b.g / 100.0 AS prev_total,
       {_sql_pct('a.g - b.g', 'b.g')} AS change_pct
FROM t a LEFT JOIN t b ON a.publisher IS NOT DISTINCT FROM b.publisher AND b.year = a.year - 1
"""


def approx_distinct_titles_per_publisher(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL titles per publisher (HyperLogLog++)."""
    return sales.groupBy("publisher").agg(
        F.approx_count_distinct("title", rsd).alias("titles_estimate"))


def approx_distinct_titles_per_publisher_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_titles_per_publisher(load_sales(spark, data_dir))


def sales_quantiles_by_genre(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-release global sales by genre.

    Rows whose four figures are all NULL are left out.  ``percentile_approx``
    merges per-task sketches, so a hot genre is summarised in bounded memory
    and the results are values present in the data.
    """
    some = None
    for c in REGION_COLUMNS:
        some = F.col(c).isNotNull() if some is None else some | F.col(c).isNotNull()
    rows = sales.where(some).select("genre", from_cents(global_cents()).alias("g"))
    q = F.percentile_approx("g", [0.5, 0.9], accuracy)
    out = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("releases"), q.alias("q"))
    return out.select("genre", "releases", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def sales_quantiles_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_quantiles_by_genre(load_sales(spark, data_dir))


def publisher_name_merge(sales: DataFrame, mapping_path: str) -> DataFrame:
    """Publishers whose names differ only in case or outer spaces, as one, with their totals.

    Writes the mapping (variant, publisher) from stored to merged names to
    ``mapping_path``.  Returns publisher, the spelling most of its rows have
    without outer spaces (ties to the smallest), variants, releases and
    global_total.  Rows are first reduced to one for each stored name, so a hot
    publisher costs no more than any other.
    """
    stored = (sales.where(F.col("publisher").isNotNull()).groupBy(F.col("publisher").alias("variant"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(global_cents()).alias("cents"))
              .select("variant", "n", "cents", F.trim("variant").alias("spelling"),
                      F.lower(F.trim("variant")).alias("key")))
    spellings = stored.groupBy("key", "spelling").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.collect_list("variant").alias("variants"))
    merged = reliable_checkpoint(spellings.groupBy("key").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "spelling"))["spelling"].alias("publisher"),
        F.array_sort(F.flatten(F.collect_list("variants"))).alias("variants"), F.sum("n").alias("releases"),
        from_cents(F.sum("cents")).alias("global_total")).drop("key"))
    merged.select(F.explode("variants").alias("variant"), "publisher").write.parquet(mapping_path)
    return merged


def publisher_name_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publisher_name_merge(load_sales(spark, data_dir), fresh_path(spark, "publisher-names"))


PUBLISHER_NAME_MERGE_SQL = f"""
WITH spellings AS (
  SELECT lower(trim(publisher)) AS key, trim(publisher) AS spelling, count(*) AS n
  FROM game_sales WHERE publisher IS NOT NULL GROUP BY ALL),
named AS (
  SELECT key, arg_min(spelling, (-n, spelling)) AS publisher FROM spellings GROUP BY key)
SELECT named.publisher, list_sort(list(DISTINCT s.publisher)) AS variants, count(*) AS releases,
       sum({_GLOBAL}) / 100.0 AS global_total
FROM game_sales s JOIN named ON lower(trim(s.publisher)) = named.key GROUP BY named.key, named.publisher
"""
