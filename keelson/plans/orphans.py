"""Find who the customers are that order documents name but the dimension lacks, by their e-mails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.times import strip_spaces
from keelson.operators import documents as docs_ops
from keelson.operators.common import skew_safe_left_join
from keelson.plans.documents import doc_customers_missing_from_dimension
from keelson.sources.tables import read_table, write_table
from keelson.workspace import run_folder


def normalized_email(email: str) -> Column:
    """Lower-cased without surrounding white space; NULL for an empty one."""
    return F.nullif(F.lower(strip_spaces(F.col(email))), F.lit(""))


def match_by_email(orphans: DataFrame, customers: DataFrame) -> DataFrame:
    """For every orphan with a match, ``n_candidates`` customers that share an e-mail with it, and their id if there is one.

    ``orphans`` (orphan, email) and ``customers`` (id, email) may repeat pairs. An e-mail is first reduced to the number of its customers and
    the smallest and largest of their ids, so one shared by very many costs each orphan a single row. Customers that share several
    e-mails with an orphan were then counted too often. They are found through the orphan's rarer e-mails alone, which
    leaves the most common one out of every join.
    """
    links = orphans.where(F.col("email").isNotNull()).distinct()
    known = customers.where(F.col("email").isNotNull() & F.col("id").isNotNull()).distinct()
    emails = known.groupBy("email").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    shared = skew_safe_left_join(links, emails, "email", spread_by="orphan").where(F.col("n").isNotNull())
    found = shared.groupBy("orphan").agg(
        F.sum("n").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max(F.struct("n", "email"))["email"].alias("commonest"),
        F.count(F.lit(1)).alias("emails"),
    )
    several = known.groupBy("id").agg(F.collect_set("email").alias("emails")).where(F.size("emails") > 1)
    rarer = shared.select("orphan", "email").join(found.where("emails > 1").select("orphan", "commonest"), "orphan").where("email != commonest")
    both = rarer.join(several.select("id", "emails", F.explode("emails").alias("email")), "email")
    repeated = both.groupBy("orphan", "id").agg(
        (F.count(F.lit(1)) - 1 + F.max(F.array_contains("emails", F.col("commonest")).cast("int"))).alias("extra")
    )
    extra = repeated.groupBy("orphan").agg(F.sum("extra").alias("extra"))
    return found.join(extra, "orphan", "left").select(
        "orphan",
        (F.col("n") - F.coalesce("extra", F.lit(0))).alias("n_candidates"),
        F.when(F.col("low") == F.col("high"), F.col("low")).alias("matched_id"),
    )


def orphan_customer_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve document customers without a dimension row to existing customers who share an e-mail with them.

    Writes the report and the order documents, in which a customer with exactly one candidate carries that one's id.
    """
    docs = read_table(spark, tables_dir, "order_docs")
    orphans = doc_customers_missing_from_dimension(spark, tables_dir)
    named = docs_ops.doc_customers(docs).select(F.col("customer_id").alias("orphan"), normalized_email("customer_email").alias("email"))
    # Documents of known customers, one of whom may place most orders, leave before the e-mails are compared.
    named = named.distinct().join(orphans.select(F.col("customer_id").alias("orphan")), "orphan", "left_semi")
    dim = read_table(spark, tables_dir, "customer_dim").select(F.col("customer_id").alias("id"), normalized_email("email").alias("email"))
    matches = match_by_email(named, dim).withColumnRenamed("orphan", "customer_id")
    out = run_folder(spark, "orphan_customers")
    report = orphans.join(matches, "customer_id", "left").fillna(0, ["n_candidates"])
    report = spark.read.parquet(write_table(report, f"{out}/matches"))

    ids = report.where("matched_id IS NOT NULL").select(
        F.col("customer_id").alias("__orphan"), F.concat(F.lit("C"), F.col("matched_id").cast("string")).alias("__matched")
    )
    keyed = docs.withColumn("__orphan", docs_ops.nested_field(docs, "customer", "customer_id"))
    keyed = keyed.withColumn("__spread", F.xxhash64("order_id"))
    joined = skew_safe_left_join(keyed, ids, "__orphan", spread_by="__spread")
    renamed = F.transform_values("customer", lambda key, value: F.when(key == "customer_id", F.col("__matched")).otherwise(value))
    resolved = joined.withColumn("customer", F.when(F.col("__matched").isNotNull(), renamed).otherwise(F.col("customer")))
    write_table(resolved.select(*docs.columns), f"{out}/order_docs")
    return report
