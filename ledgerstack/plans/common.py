"""Building blocks shared by several queries: current applications and loan places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import unique_by
from ..operators.versions import latest_by_key
from ..sources.files import read_table
from ..functions.text import trim_ws


def current_applications(loan_apply: DataFrame) -> DataFrame:
    """Newest version of each application (greatest ``updated_at`` per ``id``).

    Rows equal in ``id`` and ``updated_at`` are copies, so no tie is left.
    """
    return latest_by_key(loan_apply, ["id"], ["updated_at"])


def city_places(dict_citys: DataFrame, dict_provinces: DataFrame) -> DataFrame:
    """One row per city code: its cleaned name and its province's code, name and region.

    Province columns are NULL when the city's province is missing or unmatched.
    Codes compare exactly.  Both lookups are de-duplicated by code first.
    """
    provinces = unique_by(dict_provinces.select("province_code", "province_name", "region_name", "id"),
                          "province_code", "id").drop("id")
    cities = unique_by(dict_citys.select("city_code", "city_name", "province_code", "id"),
                       "city_code", "id").drop("id")
    return (cities.join(provinces, "province_code", "left")
            .select("city_code", trim_ws("city_name").alias("city_name"),
                    F.when(F.col("province_name").isNotNull() | F.col("region_name").isNotNull(),
                           F.col("province_code")).alias("province_code"),
                    "province_name", "region_name"))


def city_places_from(spark: SparkSession, folder: str) -> DataFrame:
    return city_places(read_table(spark, folder, "dict_citys"), read_table(spark, folder, "dict_provinces"))


def loans_with_place(loans: DataFrame, applications: DataFrame, places: DataFrame) -> DataFrame:
    """Loans with the province and region of their application's city.

    ``applications`` must hold one row per id.  A loan whose application, city
    or province is missing gets NULL place columns.
    """
    apps = applications.select(F.col("id").alias("apply_id"), "city_code")
    place = places.select("city_code", "province_code", "province_name", "region_name")
    return (loans.join(apps, "apply_id", "left")
            .join(place, "city_code", "left"))
