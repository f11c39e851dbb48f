"""Monthly arrival counts, stored as raw CSV lines, and the reports built on them.

The lines table holds `line_id, file_name, line_no, line`. `arrival_records`
turns it into typed records once; every report below is a few DataFrame
operations over those records, planned by Catalyst with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.fields import (
    comma_fields,
    csv_fields,
    field_at,
    int_or_fail,
    int_or_null,
    strip_one_cr,
)
from tally.operators.aggregate import asc, desc, pivot_sum, rank_within, top_k
from tally.sinks.text import delimited_lines, key_value_lines
from tally.sources.tables import read_table

FIELDS = ["continent", "country", "state", "wayin", "year", "month", "count"]

# Ways of entry, output column -> exact label, in the order the totals are written.
MODES = {"land": "Land", "sea": "Sea", "air": "Air", "river": "River"}


def arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_lines")


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines that still hold text once one trailing CR is removed, with that text as `text`."""
    return lines.withColumn("text", strip_one_cr(F.col("line"))).where(F.col("text") != "")


def arrival_records(lines: DataFrame) -> DataFrame:
    """Typed arrival records, one per non-blank line, quote-aware.

    Adds `n_fields`, the seven text fields (empty as null), `year_text`,
    `count_text` and the typed `year` (int) and `count` (bigint); a number
    that is not an optional sign and digits, or does not fit, is null.
    """
    parsed = non_blank(lines).withColumn("_fields", csv_fields(F.col("text")))
    texts = [field_at(F.col("_fields"), i).alias(name) for i, name in enumerate(FIELDS)]
    return (
        parsed.select("*", F.size("_fields").alias("n_fields"), *texts)
        .withColumnRenamed("year", "year_text")
        .withColumnRenamed("count", "count_text")
        .withColumn("year", int_or_null(F.col("year_text"), "int"))
        .withColumn("count", int_or_null(F.col("count_text"), "bigint"))
        .drop("_fields")
    )


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_records(arrival_lines(spark, data_dir))


RECORD_COLUMNS = ["line_id", "continent", "country", "state", "wayin", "year", "month", "count"]


def parse_arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed arrival records keyed by line_id."""
    return records(spark, data_dir).select(*RECORD_COLUMNS)


def known_mode(wayin):
    return F.coalesce(wayin.isin(*MODES.values()), F.lit(False))


def rejection_reason(recs: DataFrame):
    """The first failed check of a record, or null for a good one."""
    return (
        F.when(F.col("n_fields") != len(FIELDS), F.lit("fields"))
        .when(F.col("count").isNull(), F.lit("count"))
        .when(F.col("year").isNull(), F.lit("year"))
        .when(~known_mode(F.col("wayin")), F.lit("wayin"))
    )


def quarantine(recs: DataFrame) -> DataFrame:
    return recs.withColumn("reason", rejection_reason(recs)).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def quarantine_arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines failing validation, with the first reason that applies."""
    return quarantine(records(spark, data_dir))


def good_records(recs: DataFrame) -> DataFrame:
    return recs.where(rejection_reason(recs).isNull())


def split_arrivals_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records split on every comma with quotes kept, as a plain delimited loader does."""
    lines = non_blank(arrival_lines(spark, data_dir)).withColumn("_fields", comma_fields(F.col("text")))
    texts = [field_at(F.col("_fields"), i, empty_as_null=False).alias(n) for i, n in enumerate(FIELDS)]
    return lines.select("line_id", *texts).select(
        "line_id", "continent", "country", "state", "wayin",
        int_or_null(F.col("year"), "int").alias("year"), "month",
        int_or_null(F.col("count"), "bigint").alias("count"),
    )


def arrival_count_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's count under the zero, null and fail policies."""
    return records(spark, data_dir).select(
        "line_id",
        "count_text",
        F.col("count").alias("count_or_null"),
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count_or_zero"),
        F.col("count").isNotNull().alias("valid"),
    )


def duplicate_arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line texts found on two or more lines, blank lines aside."""
    return (
        non_blank(arrival_lines(spark, data_dir))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") > 1)
    )


def arrival_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines, blank lines, records, bad counts and its line_id span."""
    lines = arrival_lines(spark, data_dir)
    text = strip_one_cr(F.col("line"))
    count_text = field_at(csv_fields(text), 6)
    bad_count = (text != "") & int_or_null(count_text, "bigint").isNull()
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(text == "").alias("blank_lines"),
        F.count_if(text != "").alias("records"),
        F.count_if(bad_count).alias("bad_counts"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def by_mode(recs: DataFrame, key: str = "country") -> DataFrame:
    """Totals per key split by way of entry; a bad count counts 0."""
    return pivot_sum(recs, [key], "wayin", "count", MODES)


def arrivals_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per country by way of entry, sorted by country (byte order, null last)."""
    return by_mode(records(spark, data_dir)).orderBy(asc("country"))


def by_mode_lines(totals: DataFrame) -> DataFrame:
    """`country<TAB>land sea air river` text lines, in the frame's order."""
    return key_value_lines(totals, "country", list(MODES))


def country_totals(recs: DataFrame) -> DataFrame:
    return recs.groupBy("country").agg(F.sum("count").alias("total"))


def ranking_order():
    return [desc("total"), asc("country")]


def arrivals_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per country, bad counts skipped, largest first."""
    return country_totals(records(spark, data_dir)).orderBy(*ranking_order())


def ranking_lines(ranking: DataFrame, sep: str = "\t") -> DataFrame:
    """`country<sep>total` text lines with null written as an empty field."""
    return delimited_lines(ranking.select("country", "total"), sep)


class InvalidCountError(ValueError):
    """A strict job met a record whose count is missing or not an integer."""


def first_invalid_count(recs: DataFrame):
    """The first record (by line_id) with an invalid count, or None. Fetches at most one row."""
    bad = recs.where(F.col("count").isNull()).select("line_id", "file_name", "line_no", "count_text")
    rows = bad.orderBy("line_id").limit(1).collect()
    return rows[0] if rows else None


def strict_ranking(recs: DataFrame) -> DataFrame:
    """Country totals that fail the job when any count is invalid."""
    checked = recs.withColumn("count", int_or_fail(F.col("count_text"), "count"))
    return country_totals(checked).orderBy(*ranking_order())


def arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict ranking, or no rows at all when any record has an invalid count.

    Totals and invalid counts come from one aggregation, so the lines are
    parsed once. The command-line job raises InvalidCountError instead and
    writes nothing.
    """
    recs = records(spark, data_dir)
    totals = recs.groupBy("country").agg(F.sum("count").alias("total"), F.count_if(F.col("count").isNull()).alias("bad"))
    checked = totals.withColumn("bad", F.sum("bad").over(Window.partitionBy(F.lit(0))))
    return checked.where("bad = 0").select("country", "total").orderBy(*ranking_order())


def arrivals_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest country totals, pos 1..10."""
    ranked = top_k(country_totals(records(spark, data_dir)), ranking_order(), 10)
    return ranked.select("pos", "country", "total")


def arrivals_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).groupBy("continent").agg(
        F.count(F.lit(1)).alias("records"), F.sum("count").alias("total")
    )


def arrivals_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("records"), F.sum("count").alias("total")
    )


def arrivals_top_states_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the three states of entry with the largest totals."""
    totals = records(spark, data_dir).groupBy("country", "state").agg(F.sum("count").alias("total"))
    ranked = rank_within(totals, ["country"], [desc("total"), asc("state")], 3)
    return ranked.select("country", F.col("pos").cast("int"), "state", "total")


def arrivals_bag_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the sorted bag of (wayin, count) records, repeats kept.

    Equal records are counted before the shuffle (map-side combine), so a hot
    country moves one (wayin, count, repeats) run per distinct record rather
    than every record; the runs are sorted and expanded back into the full bag
    after the shuffle. The finished bag of a country is still one array value.
    """
    recs = records(spark, data_dir)
    runs = recs.groupBy("country", "wayin", "count").agg(F.count(F.lit(1)).alias("n"))
    sorted_runs = F.sort_array(F.collect_list(F.struct("wayin", "count", "n")))
    bag = F.flatten(
        F.transform(
            sorted_runs,
            lambda r: F.array_repeat(
                F.struct(r["wayin"].alias("wayin"), r["count"].alias("count")),
                r["n"].cast("int"),
            ),
        )
    )
    return runs.groupBy("country").agg(bag.alias("records"))


def unmatched_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way-of-entry labels outside the four known ones, and what they carry."""
    recs = records(spark, data_dir).where(~known_mode(F.col("wayin")))
    return recs.groupBy("wayin").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("count").alias("total"),
        F.count_distinct("country").alias("countries"),
    )


def arrivals_yearly_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_mode(records(spark, data_dir), "year")


# Reference SQL (DuckDB dialect) over a view named arrival_lines: the typed
# arrival records, parsed with the same quote rules as `arrival_records`.
ARRIVAL_RECORDS_SQL = r"""
WITH src AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM arrival_lines
), split AS (
  SELECT line_id, file_name, line_no, line,
         list_transform(
           regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*(?:"[^,]*)?|[^,]*)', 1),
           lambda x: CASE WHEN starts_with(x, '"')
                THEN replace(regexp_extract(x, '^"([^"]*(?:""[^"]*)*)', 1), '""', '"')
                     || substr(x, length(regexp_extract(x, '^"([^"]*(?:""[^"]*)*)', 1)) + 3)
                ELSE x END) AS f
  FROM src WHERE text <> ''
)
SELECT line_id, file_name, line_no, line, len(f) AS n_fields,
       nullif(f[1], '') AS continent, nullif(f[2], '') AS country, nullif(f[3], '') AS state,
       nullif(f[4], '') AS wayin, nullif(f[5], '') AS year_text,
       CASE WHEN regexp_matches(f[5], '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS year,
       nullif(f[6], '') AS month,
       nullif(f[7], '') AS count_text,
       CASE WHEN regexp_matches(f[7], '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS count
FROM split
"""

PARSE_ARRIVAL_LINES_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT line_id, continent, country, state, wayin, year, month, count FROM r
"""

QUARANTINE_ARRIVAL_LINES_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT * FROM (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN n_fields <> 7 THEN 'fields' WHEN count IS NULL THEN 'count'
              WHEN year IS NULL THEN 'year'
              WHEN wayin IS NULL OR wayin NOT IN ('Air', 'Land', 'Sea', 'River') THEN 'wayin' END AS reason
  FROM r) q
WHERE reason IS NOT NULL
"""

ARRIVALS_BY_MODE_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT country,
       CAST(coalesce(sum(CASE WHEN wayin = 'Land' THEN coalesce(count, 0) END), 0) AS BIGINT) AS land,
       CAST(coalesce(sum(CASE WHEN wayin = 'Sea' THEN coalesce(count, 0) END), 0) AS BIGINT) AS sea,
       CAST(coalesce(sum(CASE WHEN wayin = 'Air' THEN coalesce(count, 0) END), 0) AS BIGINT) AS air,
       CAST(coalesce(sum(CASE WHEN wayin = 'River' THEN coalesce(count, 0) END), 0) AS BIGINT) AS river
FROM r GROUP BY country
"""

ARRIVALS_RANKING_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT country, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY country
"""

ARRIVALS_TOP_STATES_PER_COUNTRY_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}),
t AS (SELECT country, state, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY country, state)
SELECT country, pos, state, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
         ORDER BY total DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS pos FROM t) x
WHERE pos <= 3
"""

UNMATCHED_MODES_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT wayin, count(*) AS records, CAST(sum(count) AS BIGINT) AS total,
       count(DISTINCT country) AS countries
FROM r WHERE wayin IS NULL OR wayin NOT IN ('Air', 'Land', 'Sea', 'River')
GROUP BY wayin
"""


def normalized(col):
    """Text with surrounding spaces removed and letters in lower case."""
    return F.lower(F.trim(col))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names that differ only in case or surrounding spaces, which split one
    country's totals over several keys."""
    recs = records(spark, data_dir).where(F.col("country").isNotNull())
    per = recs.groupBy(normalized(F.col("country")).alias("normalized")).agg(
        F.count_distinct("country").alias("variants"),
        F.sort_array(F.collect_set("country")).alias("spellings"),
        F.count(F.lit(1)).alias("records"),
        F.sum("count").alias("total"),
    )
    return per.where(F.col("variants") > 1)


def mode_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Way-of-entry labels that miss the exact match only by case or spaces, with the
    label they resemble and the arrivals the exact match leaves out."""
    canon = {label.lower(): label for label in MODES.values()}
    mapping = F.create_map(*[F.lit(x) for pair in canon.items() for x in pair])
    recs = records(spark, data_dir).where(~known_mode(F.col("wayin")) & F.col("wayin").isNotNull())
    close = recs.withColumn("resembles", mapping[normalized(F.col("wayin"))]).where(F.col("resembles").isNotNull())
    return close.groupBy("wayin", "resembles").agg(F.count(F.lit(1)).alias("records"), F.sum("count").alias("total"))


# English month names; a month field matches one by its first three letters, in any case.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]


def month_number(month):
    """1-12 for a month written as an English name or its three-letter abbreviation, else null."""
    table = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m[:3].lower()), F.lit(i))])
    text = normalized(month)
    prefix = F.substring(text, 1, 3)
    full = F.lower(F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), table[prefix]))
    known = (F.length(text) == 3) | (text == full)
    return F.when(known, table[prefix])


def arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival totals per year and calendar month, month names normalized (null when unreadable)."""
    recs = records(spark, data_dir).withColumn("month_no", month_number(F.col("month")).cast("int"))
    return recs.groupBy("year", "month_no").agg(F.count(F.lit(1)).alias("records"), F.sum("count").alias("total"))


def month_over_month(recs: DataFrame) -> DataFrame:
    """Per country and calendar month, the total and its change from the country's previous month.

    `recs` holds typed records (`country`, `year`, `month`, `count`). Records
    whose year or month cannot be read have no place in time and are left to
    `arrivals_by_month`, which reports them under a null month. Bad counts are
    skipped. The window runs over monthly totals after a map-side combined
    aggregation, so a country holds one row per month it reported, however
    many records it has.
    """
    placed = recs.withColumn("month_no", month_number(F.col("month")).cast("int")).where(
        F.col("year").isNotNull() & F.col("month_no").isNotNull()
    )
    monthly = placed.groupBy("country", "year", "month_no").agg(
        F.count(F.lit(1)).alias("records"), F.sum("count").alias("total")
    )
    w = Window.partitionBy("country").orderBy("year", "month_no")
    index = F.col("year") * 12 + F.col("month_no")
    return monthly.select(
        "country",
        "year",
        "month_no",
        "records",
        "total",
        F.lag("total").over(w).alias("prev_total"),
        (F.col("total") - F.lag("total").over(w)).alias("change"),
        (index - F.lag(index).over(w)).alias("months_since_prev"),
    )


def arrivals_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month arrival totals per country over the landed arrival lines."""
    return month_over_month(records(spark, data_dir))


COUNTRY_NAME_VARIANTS_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT lower(trim(country)) AS normalized, count(DISTINCT country) AS variants,
       list_sort(list(DISTINCT country)) AS spellings, count(*) AS records, CAST(sum(count) AS BIGINT) AS total
FROM r WHERE country IS NOT NULL GROUP BY 1 HAVING count(DISTINCT country) > 1
"""

MODE_LABEL_VARIANTS_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT wayin, CASE lower(trim(wayin)) WHEN 'air' THEN 'Air' WHEN 'land' THEN 'Land'
                   WHEN 'sea' THEN 'Sea' WHEN 'river' THEN 'River' END AS resembles,
       count(*) AS records, CAST(sum(count) AS BIGINT) AS total
FROM r WHERE wayin NOT IN ('Air', 'Land', 'Sea', 'River') AND lower(trim(wayin)) IN ('air', 'land', 'sea', 'river')
GROUP BY 1, 2
"""

ARRIVALS_BY_MONTH_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}),
m AS (SELECT *, lower(trim(month)) AS t FROM r),
n AS (SELECT *, CASE WHEN length(t) = 3 OR t IN ('january','february','march','april','may','june','july',
                     'august','september','october','november','december')
                THEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   substr(t, 1, 3)) END AS month_no FROM m)
SELECT year, CAST(nullif(month_no, 0) AS INTEGER) AS month_no, count(*) AS records, CAST(sum(count) AS BIGINT) AS total
FROM n GROUP BY 1, 2
"""

ARRIVALS_MONTH_OVER_MONTH_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}),
m AS (SELECT *, lower(trim(month)) AS t FROM r),
n AS (SELECT *, CASE WHEN length(t) = 3 OR t IN ('january','february','march','april','may','june','july',
                     'august','september','october','november','december')
                THEN nullif(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                          substr(t, 1, 3)), 0) END AS month_no FROM m),
g AS (SELECT country, year, CAST(month_no AS INTEGER) AS month_no, count(*) AS records, CAST(sum(count) AS BIGINT) AS total
      FROM n WHERE year IS NOT NULL AND month_no IS NOT NULL GROUP BY 1, 2, 3)
SELECT country, year, month_no, records, total,
       lag(total) OVER w AS prev_total,
       total - lag(total) OVER w AS change,
       year * 12 + month_no - lag(year * 12 + month_no) OVER w AS months_since_prev
FROM g WINDOW w AS (PARTITION BY country ORDER BY year, month_no)
"""

SPLIT_ARRIVALS_UNQUOTED_SQL = r"""
WITH s AS (
  SELECT line_id, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM arrival_lines
  WHERE (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END) <> ''
)
SELECT line_id, f[1] AS continent, f[2] AS country, f[3] AS state, f[4] AS wayin,
       CASE WHEN regexp_matches(f[5], '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(f[5], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS year,
       f[6] AS month,
       CASE WHEN regexp_matches(f[7], '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(f[7], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS count
FROM s
"""

ARRIVAL_COUNT_POLICIES_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT line_id, count_text, count AS count_or_null, coalesce(count, 0) AS count_or_zero, count IS NOT NULL AS valid
FROM r
"""

DUPLICATE_ARRIVAL_LINES_SQL = r"""
SELECT line, count(*) AS copies, min(line_id) AS first_line_id FROM arrival_lines
WHERE (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END) <> ''
GROUP BY line HAVING count(*) > 1
"""

ARRIVAL_FILE_SUMMARY_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}),
l AS (SELECT file_name, count(*) AS lines,
             count(*) FILTER (WHERE (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                                     ELSE line END) = '') AS blank_lines,
             min(line_id) AS first_line_id, max(line_id) AS last_line_id
      FROM arrival_lines GROUP BY file_name),
b AS (SELECT file_name, count(*) FILTER (WHERE count IS NULL) AS bad_counts FROM r GROUP BY file_name)
SELECT l.file_name, lines, blank_lines, lines - blank_lines AS records, coalesce(bad_counts, 0) AS bad_counts,
       first_line_id, last_line_id
FROM l LEFT JOIN b USING (file_name)
"""

ARRIVALS_TOP_COUNTRIES_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}),
t AS (SELECT country, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS pos,
       country, total
FROM t ORDER BY pos LIMIT 10
"""

ARRIVALS_BY_CONTINENT_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT continent, count(*) AS records, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY continent
"""

ARRIVALS_BY_COUNTRY_YEAR_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT country, year, count(*) AS records, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY country, year
"""

ARRIVALS_YEARLY_BY_MODE_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT year,
       CAST(coalesce(sum(CASE WHEN wayin = 'Land' THEN coalesce(count, 0) END), 0) AS BIGINT) AS land,
       CAST(coalesce(sum(CASE WHEN wayin = 'Sea' THEN coalesce(count, 0) END), 0) AS BIGINT) AS sea,
       CAST(coalesce(sum(CASE WHEN wayin = 'Air' THEN coalesce(count, 0) END), 0) AS BIGINT) AS air,
       CAST(coalesce(sum(CASE WHEN wayin = 'River' THEN coalesce(count, 0) END), 0) AS BIGINT) AS river
FROM r GROUP BY year
"""

ARRIVALS_BAG_BY_COUNTRY_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL})
SELECT country, list(struct_pack(wayin := wayin, count := count)
                     ORDER BY wayin ASC NULLS FIRST, count ASC NULLS FIRST) AS records
FROM r GROUP BY country
"""

ARRIVALS_REPORT_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}),
t AS (SELECT country, CAST(sum(count) AS BIGINT) AS total FROM r GROUP BY country)
SELECT country, total FROM t WHERE NOT EXISTS (SELECT 1 FROM r WHERE count IS NULL)
"""
