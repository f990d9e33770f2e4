"""Partner products for the invoices that arrive on the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.streaming.feed import described, line_stream, read_or_none, run_available, run_ingest

STORED_SCHEMA = (
    "invoice_no string, customer_id bigint, lines bigint,"
    " recommendations array<struct<recommended_code: string, supporters: bigint, score: bigint>>"
)


def invoice_baskets(lines: DataFrame) -> DataFrame:
    """The distinct codes that each invoice bought so far, as a stream of changed
    invoices.  An invoice never closes, so that a late line still counts."""
    bought = described(lines).filter(
        (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("customer_id").isNotNull()
        & F.col("invoice_no").isNotNull()
    )
    return bought.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.collect_set("stock_code").alias("codes"),
        F.count(F.lit(1)).alias("lines"),
    )


def recommend(baskets: DataFrame, partners: DataFrame) -> DataFrame:
    """One row per invoice with all its ``recommendations``, which may be none."""
    pairs = baskets.withColumn("product_bought", F.explode("codes")).join(partners, "product_bought", "left")
    fresh = F.when(~F.array_contains("codes", F.col("bought_with")), F.col("bought_with"))
    scored = pairs.groupBy("invoice_no", "customer_id", "lines", fresh.alias("recommended_code")).agg(
        F.count(F.lit(1)).alias("supporters"), F.max("highest_frequency").alias("score")
    )
    row = F.when(F.col("recommended_code").isNotNull(), F.struct("recommended_code", "supporters", "score"))
    return scored.groupBy("invoice_no", "customer_id", "lines").agg(F.collect_list(row).alias("recommendations"))


def current_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """The newest recommendations of each invoice in the table at ``path``.

    Every change of an invoice appends its whole list, so nothing stored is
    rewritten and an empty list withdraws what was offered before.  An invoice
    only gains lines; their number tells which list is newest, also after a batch
    was written twice.
    """
    stored = read_or_none(spark, path, STORED_SCHEMA)
    if stored is None:  # no purchase has arrived yet
        stored = spark.createDataFrame([], STORED_SCHEMA)
    newest = stored.groupBy("invoice_no").agg(
        F.max_by(F.struct("customer_id", "recommendations"), F.col("lines")).alias("last")
    )
    return newest.select("invoice_no", F.col("last.customer_id"), F.inline("last.recommendations")).select(
        "invoice_no", "recommended_code", "customer_id", "supporters", "score"
    )


def stream_invoice_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the recommendations of all invoices on the message feed current.

    A product is recommended when it is the stored best partner of one that the
    invoice holds and isn't on the invoice itself.  ``supporters`` counts the
    products that it is the partner of.
    """
    store = jobs.store_for(spark, data_dir)
    if store.exists(jobs.BOUGHT_TOGETHER):
        partners = store.read(jobs.BOUGHT_TOGETHER)
    else:
        partners = jobs.bought_together_table(spark, data_dir)
    paths = run_ingest(spark, data_dir)
    out = f"{paths.root}/invoice_recommendations"

    def write(batch: DataFrame, epoch_id: int) -> None:
        recommend(batch, partners).write.mode("append").parquet(out)

    stream = invoice_baskets(line_stream(paths)).writeStream.outputMode("update").foreachBatch(write)
    run_available(stream, paths, "invoice_recommendations")
    return current_recommendations(spark, out)
