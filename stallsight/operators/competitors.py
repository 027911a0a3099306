"""Competitor prices from price books, and the storage revenue sheet measures.

A price book has a ``Parking Rev`` sheet (indoor and outdoor competitor
averages, one array element per year) and a ``Storage Rev`` sheet (own
charge and four typed competitor quotes per year, plus monthly revenue
groups).  Element ``k`` of a yearly array is the book's start year for that
category plus ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallsight.functions import columns as C
from stallsight.operators.uploads import valid_uploads

COMP_KEY = ["property_code", "category", "year"]


def valid_books(file_uploads: DataFrame) -> DataFrame:
    """Valid price books with their three start years as integers."""
    return valid_uploads(file_uploads, "price_book").select(
        "upload_id", "uploaded_at",
        *[F.col("year_inputs")[i].cast("int").alias(f"start_{i}") for i in range(3)])


def sheet_rows(file_uploads: DataFrame, parking_rev: DataFrame, storage_rev: DataFrame):
    """Rows of valid books with a property code, for each of the two sheets."""
    books = valid_books(file_uploads)
    park = (parking_rev.filter(F.col("property_code").isNotNull())
            .join(books, "upload_id", "inner").withColumn("sheet", F.lit(C.PARKING_SHEET)))
    stor = (storage_rev.filter(F.col("property_code").isNotNull())
            .join(books, "upload_id", "inner").withColumn("sheet", F.lit(C.STORAGE_SHEET)))
    return park, stor


def _with_copies(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("upload_id", "property_code")
    return rows.withColumn("copies", F.count("*").over(w))


def duplicate_competitor_rows(file_uploads: DataFrame, parking_rev: DataFrame,
                              storage_rev: DataFrame) -> DataFrame:
    """Rows whose property appears on two or more rows of one sheet of one book."""
    park, stor = sheet_rows(file_uploads, parking_rev, storage_rev)
    cols = ["upload_id", "sheet", "row_no", "property_code", "copies"]
    return (_with_copies(park).filter("copies > 1").select(*cols)
            .unionByName(_with_copies(stor).filter("copies > 1").select(*cols)))


def storage_quotes_average(yearly_element) -> tuple:
    """(quotes_used, average) of the four typed competitor quotes of a yearly element."""
    quotes = F.array(*[C.plain_number(yearly_element[f"comp_{i}"]) for i in range(1, 5)])
    used = F.filter(quotes, lambda q: q.isNotNull())
    total = F.aggregate(used, F.lit(0.0), lambda acc, q: acc + q)
    n = F.size(used)
    return n, F.when(n > 0, total / n).otherwise(F.lit(0.0))


def competitor_price_rows(file_uploads: DataFrame, parking_rev: DataFrame,
                          storage_rev: DataFrame) -> DataFrame:
    """Every competitor price a valid book states, before newer books win.

    Columns: property_code, category, year, comp_price, upload_id, uploaded_at.
    Properties repeated within a sheet are set aside for that sheet.
    """
    park, stor = sheet_rows(file_uploads, parking_rev, storage_rev)
    park = _with_copies(park).filter("copies = 1")
    stor = _with_copies(stor).filter("copies = 1")
    out = ["property_code", "category", "year", "comp_price", "upload_id", "uploaded_at"]
    indoor = (park.select("*", F.posexplode("average_garage").alias("k", "comp_price"))
              .withColumn("category", F.lit(C.INDOOR))
              .withColumn("year", F.col("start_0") + F.col("k")).select(*out))
    outdoor = (park.select("*", F.posexplode("average_surface").alias("k", "comp_price"))
               .withColumn("category", F.lit(C.OUTDOOR))
               .withColumn("year", F.col("start_1") + F.col("k")).select(*out))
    exploded = stor.select("*", F.posexplode("yearly").alias("k", "y"))
    _, avg = storage_quotes_average(F.col("y"))
    storage = (exploded.withColumn("comp_price", avg)
               .withColumn("category", F.lit(C.STORAGE))
               .withColumn("year", F.col("start_2") + F.col("k")).select(*out))
    return indoor.unionByName(outdoor).unionByName(storage)


def ingest_price_books(file_uploads: DataFrame, parking_rev: DataFrame,
                       storage_rev: DataFrame) -> DataFrame:
    """Competitor price per property, category and year, the latest book winning.

    An upsert by key: ``max_by`` over ``(uploaded_at, upload_id)`` keeps the
    newest book's value (even a null one).  It is an ordinary aggregate, so
    partial aggregation shrinks the data before the shuffle.
    """
    rows = competitor_price_rows(file_uploads, parking_rev, storage_rev)
    newest = F.max_by(F.struct("comp_price", "upload_id"), F.struct("uploaded_at", "upload_id"))
    return (rows.groupBy(*COMP_KEY).agg(newest.alias("v"))
            .select(*COMP_KEY, "v.comp_price", "v.upload_id"))


def competitor_price_history(comps: DataFrame) -> DataFrame:
    """Year-over-year change of each competitor price; zero counts as a price."""
    prev = comps.select("property_code", "category", (F.col("year") + 1).alias("year"),
                        F.col("comp_price").alias("prev_price"))
    return (comps.join(prev, COMP_KEY, "inner")
            .select(*COMP_KEY, "comp_price", "prev_price",
                    (F.col("comp_price") - F.col("prev_price")).alias("change")))


def attach_competitor_prices(kpis: DataFrame, comps: DataFrame) -> DataFrame:
    """Each KPI row with the competitor price of its year; missing or null gives 0."""
    quotes = comps.select("property_code", "category", "year", "comp_price")
    return (kpis.withColumn("year", F.year("period"))
            .join(quotes, ["property_code", "category", "year"], "left")
            .drop("year")
            .withColumn("comp_price", F.coalesce("comp_price", F.lit(0.0))))


def missing_competitor_prices(kpis_at_p: DataFrame, comps: DataFrame) -> DataFrame:
    """KPI rows without a positive competitor quote, and why."""
    quotes = comps.select("property_code", "category", "year", "comp_price", F.lit(True).alias("found"))
    joined = (kpis_at_p.withColumn("year", F.year("period"))
              .join(quotes, ["property_code", "category", "year"], "left"))
    reason = (F.when(F.col("found").isNull(), "no_row")
              .when(F.col("comp_price").isNull(), "null")
              .when(F.col("comp_price") == 0, "zero"))
    return (joined.filter(~(F.coalesce(F.col("comp_price"), F.lit(0.0)) > 0))
            .select("property_code", "category", "period", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _valid_storage_rows(file_uploads: DataFrame, storage_rev: DataFrame) -> DataFrame:
    books = valid_books(file_uploads)
    return storage_rev.filter(F.col("property_code").isNotNull()).join(books, "upload_id", "inner")


def storage_revenue_per_unit(file_uploads: DataFrame, storage_rev: DataFrame) -> DataFrame:
    """Revenue per occupied locker for each of the sheet's monthly groups."""
    rows = _valid_storage_rows(file_uploads, storage_rev)
    g = rows.select("upload_id", "row_no", "property_code", F.posexplode("monthly").alias("k", "m"))
    occ, rev = F.col("m.occupied_units"), F.col("m.revenue")
    avg = (F.when(occ.isNull() | (occ == 0), F.lit(0.0))
           .when(rev.isNull(), F.lit(None).cast("double"))
           .otherwise(rev / occ))
    return g.select("upload_id", "row_no", "property_code",
                    (F.col("k") + 1).cast("int").alias("month_index"),
                    occ.alias("occupied_units"), rev.alias("revenue"), avg.alias("avg_revenue"))


def storage_capacity_utilisation(file_uploads: DataFrame, storage_rev: DataFrame) -> DataFrame:
    """Occupied over available lockers per sheet row; 0 without capacity, may exceed 1."""
    rows = _valid_storage_rows(file_uploads, storage_rev)
    avail, occ = F.col("units_available"), F.col("occupied_units")
    util = F.when(avail.isNull() | (avail == 0) | occ.isNull(), F.lit(0.0)).otherwise(occ / avail)
    return rows.select("upload_id", "row_no", "property_code", "units_available", "occupied_units",
                       util.alias("utilisation"))


def storage_competitor_average(file_uploads: DataFrame, storage_rev: DataFrame) -> DataFrame:
    """Mean of the typed competitor quotes per sheet row and year, and own-charge gap inputs."""
    rows = _valid_storage_rows(file_uploads, storage_rev)
    g = rows.select("upload_id", "row_no", "property_code", "start_2",
                    F.posexplode("yearly").alias("k", "y"))
    n, avg = storage_quotes_average(F.col("y"))
    return g.select("upload_id", "row_no", "property_code",
                    (F.col("start_2") + F.col("k")).cast("int").alias("year"),
                    n.cast("int").alias("quotes_used"), avg.alias("average_charge"),
                    C.plain_number(F.col("y.current_charge")).alias("own_charge"))


def storage_competitor_gap(averages: DataFrame) -> DataFrame:
    """Own storage charge minus the competitor average; 0 when the own charge is not a number."""
    return averages.select("upload_id", "row_no", "property_code", "year", "own_charge", "average_charge",
                           F.coalesce(F.col("own_charge") - F.col("average_charge"), F.lit(0.0)).alias("gap"))


def storage_occupancy_reconciliation(file_uploads: DataFrame, storage_rev: DataFrame,
                                     storage_kpis_at_p: DataFrame) -> DataFrame:
    """Locker occupancy a price book reports against the rent-roll figure for the latest month.

    Per property the sheet row comes from the newest valid book that lists
    it exactly once.
    """
    rows = _with_copies(_valid_storage_rows(file_uploads, storage_rev)).filter("copies = 1")
    newest = (rows.groupBy("property_code")
              .agg(F.max_by(F.struct("upload_id", "occupied_units"),
                            F.struct("uploaded_at", "upload_id")).alias("v"))
              .select("property_code", "v.upload_id", F.col("v.occupied_units").alias("sheet_occupied")))
    roll = storage_kpis_at_p.select("property_code", "period", F.col("occupied_units").alias("roll_occupied"))
    return (newest.join(roll, "property_code", "inner")
            .select("property_code", "upload_id", "period", "sheet_occupied", "roll_occupied",
                    (F.col("sheet_occupied") - F.col("roll_occupied")).alias("difference")))
