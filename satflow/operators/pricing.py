"""One dollar price per calendar day of the ledger.

The price book has gaps (missing days, days without a price) and starts
later than the ledger. Both resolvers build a calendar of every day between
the first and the last block date and attach a price to each day; the
calendar holds one row per day, so it is small and bounded by the span of
the ledger, and the transactions pick their day's price with a broadcast
join instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.functions.money import DEFAULT_PRICE
from satflow.operators.ledger import block_calendar


def usable_prices(book: DataFrame) -> DataFrame:
    """Book rows with a price: one row per price_date with its adj_close as
    ``price``; exact repeats collapse (a date with two different prices keeps
    the higher, so the result stays one row per day)."""
    return (book.where(F.col("adj_close").isNotNull())
            .groupBy("price_date").agg(F.max("adj_close").alias("price")))


def ledger_days(blocks: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last UTC block date."""
    span = block_calendar(blocks).agg(F.min("tx_date").alias("lo"), F.max("tx_date").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("tx_date"))


def daily_price(book: DataFrame, blocks: DataFrame, default_price: float = DEFAULT_PRICE) -> DataFrame:
    """``price_on_days`` of every ledger day."""
    return price_on_days(book, ledger_days(blocks), default_price)


def price_on_days(book: DataFrame, days: DataFrame, default_price: float = DEFAULT_PRICE) -> DataFrame:
    """Latest known price on or before each of ``days`` (distinct tx_date).

    Columns: tx_date, price, price_date_used (null when ``default_price`` is
    used because the book has no earlier date). A day missing from the book
    takes the latest earlier book day, however far back.
    """
    prices = usable_prices(book)
    marks = (days.select("tx_date", F.lit(None).cast("double").alias("price"),
                         F.lit(None).cast("date").alias("used"), F.lit(True).alias("is_day"))
             .unionByName(prices.select(F.col("price_date").alias("tx_date"), "price",
                                        F.col("price_date").alias("used"),
                                        F.lit(False).alias("is_day"))))
    # One row per day of the ledger span plus one per book day: a bounded
    # calendar, so a single ordered window over it is cheap.
    w = Window.orderBy("tx_date", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    filled = marks.select(
        "tx_date", "is_day",
        F.last("price", ignorenulls=True).over(w).alias("price"),
        F.last("used", ignorenulls=True).over(w).alias("used"))
    return (filled.where("is_day")
            .select("tx_date",
                    F.coalesce("price", F.lit(default_price)).alias("price"),
                    F.col("used").alias("price_date_used")))


def daily_price_compat(book: DataFrame, blocks: DataFrame,
                       default_price: float = DEFAULT_PRICE) -> DataFrame:
    """Price per ledger day by four rules in order, with the rule that applied.

    1. ``default_price`` unless year >= 2010 and month > 7 (so January to
       July of every year take it);
    2. the book's price of that exact date;
    3. the price of the earliest book date in the same year;
    4. the price of the latest book date.
    """
    prices = usable_prices(book)
    days = ledger_days(blocks)
    first_of_year = (prices.groupBy(F.year("price_date").alias("year"))
                     .agg(F.min_by("price", "price_date").alias("year_first")))
    latest = prices.agg(F.max_by("price", "price_date").alias("latest")).withColumn("k", F.lit(1))
    d = (days.withColumn("year", F.year("tx_date")).withColumn("k", F.lit(1))
         .join(F.broadcast(prices.withColumnRenamed("price_date", "tx_date")), "tx_date", "left")
         .join(F.broadcast(first_of_year), "year", "left")
         .join(F.broadcast(latest), "k", "left"))
    rule1 = ~((F.col("year") >= 2010) & (F.month("tx_date") > 7))
    rule = (F.when(rule1, 1).when(F.col("price").isNotNull(), 2)
            .when(F.col("year_first").isNotNull(), 3).otherwise(4))
    price = (F.when(rule1, F.lit(default_price)).when(F.col("price").isNotNull(), F.col("price"))
             .when(F.col("year_first").isNotNull(), F.col("year_first")).otherwise(F.col("latest")))
    return d.select("tx_date", price.alias("price"), rule.cast("int").alias("rule"))
