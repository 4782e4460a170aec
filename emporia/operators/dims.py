"""Dimension tables rebuilt from the change log: users, provinces, SKUs, offers, calendar.

The catalogue tables are small and fixed in size, but nothing here assumes
it: lookups are plain left joins, which adaptive execution turns into
broadcast joins at run time when the measured side is small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import timecols as tc
from emporia.operators.cdc import current_rows

USER_FIELDS = {"id": "bigint", "user_level": "string", "birthday": "string", "gender": "string"}
PROVINCE_FIELDS = {"id": "bigint", "name": "string", "area_code": "string", "iso_code": "string",
                   "iso_3166_2": "string"}
SKU_FIELDS = {"id": "bigint", "spu_id": "bigint", "price": "decimal(18,2)", "sku_name": "string",
              "tm_id": "bigint", "category3_id": "bigint", "create_time": "string"}
SPU_FIELDS = {"id": "bigint", "spu_name": "string"}
TRADEMARK_FIELDS = {"id": "bigint", "tm_name": "string"}
CATEGORY3_FIELDS = {"id": "bigint", "name": "string", "category2_id": "bigint"}
ACTIVITY_SKU_FIELDS = {"id": "bigint", "activity_id": "bigint", "sku_id": "bigint"}
ACTIVITY_RULE_FIELDS = {"id": "bigint", "activity_id": "bigint", "activity_type": "string",
                        "condition_amount": "decimal(18,2)", "condition_num": "bigint",
                        "benefit_amount": "decimal(18,2)", "benefit_discount": "decimal(10,4)",
                        "benefit_level": "bigint"}
COUPON_FIELDS = {"id": "bigint", "coupon_type": "string", "condition_amount": "decimal(18,2)",
                 "condition_num": "bigint", "benefit_amount": "decimal(18,2)",
                 "benefit_discount": "decimal(10,4)", "range_type": "string"}
COUPON_RANGE_FIELDS = {"id": "bigint", "coupon_id": "bigint", "range_type": "string", "range_id": "bigint"}
COUPON_USE_FIELDS = {"id": "bigint", "coupon_id": "bigint", "user_id": "bigint", "order_id": "bigint",
                     "coupon_status": "string"}
HOLIDAY_FIELDS = {"id": "bigint", "year_id": "int", "holiday_id": "int", "start_date_id": "int",
                  "end_date_id": "int"}

DEFAULT_AS_OF = _dt.date(2026, 3, 16)

# Age bands and gender labels as the shop's dashboards print them.
AGE_UNDER_20 = "20岁以下"
AGE_20_TO_29 = "20岁到30岁之间"
AGE_30_AND_OVER = "30岁以上"
GENDER_FEMALE = "女"
GENDER_MALE = "男"


def age_years(birthday: Column, as_of: _dt.date) -> Column:
    """Difference of calendar years, not completed years."""
    return F.lit(as_of.year) - F.year(birthday)


def age_group(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age < 20, F.lit(AGE_UNDER_20))
            .when(age < 30, F.lit(AGE_20_TO_29))
            .otherwise(F.lit(AGE_30_AND_OVER)))


def gender_label(gender: Column) -> Column:
    return F.when(gender == "F", F.lit(GENDER_FEMALE)).when(gender == "M", F.lit(GENDER_MALE))


def user_dimension(cdc: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current users with age band and gender label as of a date."""
    u = current_rows(cdc, "user_info", USER_FIELDS)
    bday = F.try_to_date(F.col("birthday"), "yyyy-MM-dd")
    return u.select(
        "id", "user_level", bday.alias("birthday"), "gender",
        age_group(age_years(bday, as_of)).alias("age_group"),
        gender_label(F.col("gender")).alias("gender_label"),
    )


def province_dimension(cdc: DataFrame) -> DataFrame:
    return current_rows(cdc, "base_province", PROVINCE_FIELDS)


def sku_dimension_expanded(cdc: DataFrame, zone: str = tc.SHOP_ZONE) -> DataFrame:
    """Current SKUs with their SPU, brand and category names; a missing match is null."""
    sku = current_rows(cdc, "sku_info", SKU_FIELDS)
    spu = current_rows(cdc, "spu_info", SPU_FIELDS).withColumnRenamed("id", "_spu")
    tm = current_rows(cdc, "base_trademark", TRADEMARK_FIELDS).withColumnRenamed("id", "_tm")
    c3 = current_rows(cdc, "base_category3", CATEGORY3_FIELDS).select(
        F.col("id").alias("_c3"), F.col("name").alias("category3_name"))
    j = (sku.join(spu, sku.spu_id == spu._spu, "left")
         .join(tm, sku.tm_id == tm._tm, "left")
         .join(c3, sku.category3_id == c3._c3, "left"))
    return j.select(
        F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id", "price", "sku_name",
        tc.parse_wall_clock("create_time", zone).alias("create_time"),
        "spu_name", "tm_name", "category3_name",
    )


def spu_from_sku(cdc: DataFrame) -> DataFrame:
    """Product-family rows derived from current SKUs.

    ``spu_name`` is the greatest SKU name cut after the first space found at
    or after character 9 (the space kept); empty when there is none.
    """
    sku = current_rows(cdc, "sku_info", SKU_FIELDS)
    agg = sku.groupBy("spu_id").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.max("category3_id").alias("category3_id"),
        F.max("tm_id").alias("tm_id"),
        F.max("sku_name").alias("_name"),
    )
    p = F.locate(" ", F.col("_name"), 9)
    return agg.select(
        "spu_id", "sku_count", "category3_id", "tm_id",
        F.when(p > 0, F.substring(F.col("_name"), 1, p)).otherwise(F.lit("")).alias("spu_name"),
    )


def holiday_dimension(cdc: DataFrame) -> DataFrame:
    return current_rows(cdc, "holiday_info", HOLIDAY_FIELDS)


def calendar_dates(holidays: DataFrame) -> DataFrame:
    """Every calendar date of every year that the holiday table covers.

    Columns: ``date_id`` (yyyyMMdd as int), ``date``, week of year, weekday
    (Sunday 1), day, month, quarter, year and a Monday-to-Friday work-day flag.
    """
    years = holidays.select(F.col("year_id").alias("y")).filter(F.col("y").isNotNull()).distinct()
    days = years.select(F.explode(F.sequence(
        F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31)),
    )).alias("date"))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_id"),
        "date",
        F.weekofyear("date").alias("week_id"),
        F.dayofweek("date").alias("week_day"),
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.when(F.dayofweek("date").between(2, 6), 1).otherwise(0).alias("is_workday"),
    )


def tag_holidays(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday containing each date (lowest holiday_id on overlap), or 0.

    The range condition is joined on the year, so no date meets a holiday
    of another year; holidays per year are few.
    """
    h = holidays.select("year_id", "holiday_id", "start_date_id", "end_date_id")
    d = dates.select("date_id", (F.col("date_id") / 10000).cast("int").alias("_y"))
    j = d.join(h, (d._y == h.year_id) & F.col("date_id").between(F.col("start_date_id"), F.col("end_date_id")),
               "left")
    return j.groupBy("date_id").agg(F.coalesce(F.min("holiday_id"), F.lit(0)).cast("int").alias("holiday_id"))
