"""Text reports of frequent itemsets and association rules.

Both are small (a few lines per size), so each is written as one ordered text
file and read back whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _tuple_text(items: Column) -> Column:
    """``(a, b)`` for an array of codes."""
    return F.concat(F.lit("("), F.array_join(F.transform(items, lambda x: x.cast("string")), ", "), F.lit(")"))


def _write_sections(spark: SparkSession, body: DataFrame, titles: list[tuple[int, str]], path: str) -> None:
    """Write title lines and ``(size, rank, line)`` body rows as one file, sections separated by blank lines."""
    heads = spark.createDataFrame([(s, -1, t) for s, t in titles], "size int, rank int, line string")
    blanks = spark.createDataFrame([(s, 1 << 30, "") for s, _ in titles[:-1]], "size int, rank int, line string")
    lines = heads.unionByName(body.select("size", "rank", "line")).unionByName(blanks)
    (
        lines.repartition(1)
        .sortWithinPartitions("size", "rank")
        .select(F.col("line").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` for every line of the report, in file order."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line"))


def write_itemset_report(spark: SparkSession, top: DataFrame, path: str, top_n: int, sizes: list[int]) -> None:
    """Per size a title ``Top N frequent items K=s:``, then ``itemset<TAB>support`` lines.

    Size 1 prints the bare code, larger sizes ``(a, b)``.
    """
    text = F.when(F.col("size") == 1, F.col("items")[0].cast("string")).otherwise(_tuple_text(F.col("items")))
    body = top.select("size", "rank", F.concat_ws("\t", text, F.col("support").cast("string")).alias("line"))
    _write_sections(spark, body, [(s, f"Top {top_n} frequent items K={s}:") for s in sizes], path)


def read_itemset_report(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of an itemset report as ``(size, rank, itemset, support)``."""
    return _parse_sections(spark, path, r"^Top \d+ frequent items K=(\d+):$").select(
        "size",
        "rank",
        F.col("fields")[0].alias("itemset"),
        F.col("fields")[1].cast("bigint").alias("support"),
    )


def write_rule_report(spark: SparkSession, rules: DataFrame, path: str, sizes: list[int]) -> None:
    """Per size a title ``Association rules for K=s:``, then tab-separated rule lines.

    A rule prints as ``(a,)->c`` or ``(a, b)->c``, followed by norm_lift, lift,
    confidence and interest, in rank order.
    """
    ante = F.when(
        F.size("antecedent") == 1, F.concat(F.lit("("), F.col("antecedent")[0].cast("string"), F.lit(",)"))
    ).otherwise(_tuple_text(F.col("antecedent")))
    rule = F.concat(ante, F.lit("->"), F.col("consequent").cast("string"))
    body = rules.select(
        "size",
        "rank",
        F.concat_ws(
            "\t",
            rule,
            *[F.col(c).cast("string") for c in ("norm_lift", "lift", "confidence", "interest")],
        ).alias("line"),
    )
    _write_sections(spark, body, [(s, f"Association rules for K={s}:") for s in sizes], path)


def read_rule_report(spark: SparkSession, path: str) -> DataFrame:
    """Rule lines as ``(size, rank, rule, norm_lift, lift, confidence, interest)``."""
    parsed = _parse_sections(spark, path, r"^Association rules for K=(\d+):$")
    return parsed.select(
        "size",
        "rank",
        F.col("fields")[0].alias("rule"),
        *[F.col("fields")[i + 1].cast("double").alias(c) for i, c in enumerate(("norm_lift", "lift", "confidence", "interest"))],
    )


def _parse_sections(spark: SparkSession, path: str, title_pattern: str) -> DataFrame:
    """Attach to each data line the size of the section it follows and its rank within it."""
    lines = _read_lines(spark, path)
    titled = lines.withColumn(
        "title_size", F.when(F.col("line").rlike(title_pattern), F.regexp_extract("line", title_pattern, 1).cast("int"))
    )
    # A report is one small file read whole, so ordering its lines is a single small task.
    upto = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sections = titled.withColumn("size", F.last("title_size", ignorenulls=True).over(upto))
    data = sections.where(F.col("title_size").isNull() & (F.col("line") != ""))
    by_section = Window.partitionBy("size").orderBy("line_no")
    return data.select(
        F.col("size").cast("int"),
        F.row_number().over(by_section).cast("int").alias("rank"),
        F.split("line", "\t").alias("fields"),
    )
