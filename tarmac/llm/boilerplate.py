"""Remove lines that many sites share.

Every line's hash gets a HyperLogLog sketch of the sites that hold it; sketches
merge by aggregation, so a line on very many pages is combined within each task
first.  A sketch far from the threshold decides at once; for lines near it the
distinct sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.fields import WHITE_SPACE
from tarmac.llm.staging import staged

_LG_REGISTERS = 8
# Three standard errors of a sketch with 2**8 registers (1.04 / 16 each).
_SLACK = 0.2

def _stripped(text: str | Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _key(line: Column) -> Column:
    """128 bits of the line without outer white space, in lower case."""
    plain = F.lower(_stripped(line))
    return F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b"))


def drop_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 5, min_chars: int = 20) -> DataFrame:
    """Remove lines found on ``min_sites`` sites or more, but for their first copy.

    ``docs`` needs ``doc_id``, ``text`` and the column ``site``.  Lines compare
    without outer white space and in lower case; shorter ones than ``min_chars``
    go only next to a line that goes, as parts of the same block.  The copy with the smallest doc_id and line
    number stays, so no text is lost from the corpus.  Returns the same columns;
    a document that had nothing but such lines is left out.  Null, empty and
    unaffected texts stay as they are; rows without a site count for no site.
    """
    lines = (docs.select("doc_id", F.col(site).alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .where(_stripped("line") != "")
             .select("doc_id", "place", "site", _key(F.col("line")).alias("key"), (F.length(_stripped("line")) >= min_chars).alias("long")))
    spread = lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), F.lit(_LG_REGISTERS))).alias("sites"),
        F.count("site").alias("copies"), F.min(F.struct("doc_id", "place")).alias("first"))
    likely = staged(spread.where(f"copies >= {min_sites} and sites >= {min_sites * (1 - _SLACK)}"), "line-spread")
    certain = F.col("sites") > min_sites * (1 + _SLACK)
    near = likely.where(~certain).select("key")
    exact = (lines.join(near, "key").where("site is not null").select("key", "site").distinct()
             .groupBy("key").count().where(F.col("count") >= min_sites).select("key"))
    shared = staged(likely.where(certain).select("key", "first")
                    .unionByName(likely.join(exact, "key").select("key", "first")), "shared-lines")
    found = lines.join(shared, "key").where(F.struct("doc_id", "place") != F.col("first")).select("doc_id", "place", "long")
    # Lines that follow each other are as far from their rank: such a block goes if it has a long line.
    block = F.col("place") - F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    dropped = (found.withColumn("block", block).withColumn("goes", F.max("long").over(Window.partitionBy("doc_id", "block"))).where("goes")
               .groupBy("doc_id").agg(F.sort_array(F.collect_list("place")).alias("places")))

    # Keep the runs of lines between dropped ones: linear in the number of lines.
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id")).join(dropped.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"), "left")
    split = F.split("row.text", "\n")
    runs = F.zip_with(F.concat(F.array(F.lit(-1)), "places"), F.concat("places", F.array(F.size(split))),
                      lambda a, b: F.slice(split, a + 2, b - a - 1))
    kept = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    return (row.select("row", "places", kept.alias("kept")).where(F.col("places").isNull() | (_stripped("kept") != ""))
            .select(*[F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
