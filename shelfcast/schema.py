"""Column names, layer column lists and the fixed label values of the demand panel."""

from __future__ import annotations

from pyspark.sql import types as T

PAIR = ["store_id", "product_id"]
KEY = ["date", "store_id", "product_id"]

# Integer measures of the panel: own store and network-wide totals.
QUANTITY_COLUMNS = [
    "sold_qty", "stock_qty", "received_qty", "ordered_qty", "receipt_count",
    "net_sold_qty", "net_stock_qty", "net_received_qty", "net_receipt_count",
]

ORIGIN_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("is_promo", T.BooleanType()),
    T.StructField("is_day_off", T.BooleanType()),
    T.StructField("category", T.StringType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("inn", T.StringType()),
] + [T.StructField(c, T.IntegerType()) for c in QUANTITY_COLUMNS])

ORIGIN_COLUMNS = [f.name for f in ORIGIN_SCHEMA.fields]

# Values a landed line must carry to be loaded (besides a valid date and both ids).
REQUIRED_VALUE_COLUMNS = ["price", "is_promo", "is_day_off"] + QUANTITY_COLUMNS

ENRICHED_EXTRA = [
    ("dow", T.IntegerType()), ("dom", T.IntegerType()), ("month", T.IntegerType()), ("year", T.IntegerType()),
    ("season_class", T.StringType()), ("in_season", T.BooleanType()),
    ("temp_c", T.DoubleType()), ("pressure_mmhg", T.DoubleType()),
]
ENRICHED_COLUMNS = ORIGIN_COLUMNS + [n for n, _ in ENRICHED_EXTRA]
ENRICHED_SCHEMA = T.StructType(list(ORIGIN_SCHEMA.fields) + [T.StructField(n, t) for n, t in ENRICHED_EXTRA])

RECOVERY_EXTRA = [
    ("is_poisson", T.BooleanType()), ("median_lag_days", T.DoubleType()),
    ("sold_adj", T.IntegerType()), ("ordered_adj", T.IntegerType()),
    ("received_adj", T.IntegerType()), ("stock_adj", T.IntegerType()),
]
RECOVERY_COLUMNS = ENRICHED_COLUMNS + [n for n, _ in RECOVERY_EXTRA]
RECOVERY_SCHEMA = T.StructType(list(ENRICHED_SCHEMA.fields) + [T.StructField(n, t) for n, t in RECOVERY_EXTRA])

FORECAST_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("forecast_qty", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Column names of source files and stored tables in the original (Russian) naming, mapped to the names used here.
SOURCE_COLUMN_NAMES = {
    "Дата": "date", "Магазин": "store_id", "Товар": "product_id", "Цена": "price", "Акция": "is_promo",
    "Выходной": "is_day_off", "Категория": "category", "ПотребГруппа": "consumer_group", "МНН": "inn",
    "Продано": "sold_qty", "Остаток": "stock_qty", "Поступило": "received_qty", "Заказ": "ordered_qty",
    "КоличествоЧеков": "receipt_count", "ПроданоСеть": "net_sold_qty", "ОстатокСеть": "net_stock_qty",
    "ПоступилоСеть": "net_received_qty", "КоличествоЧековСеть": "net_receipt_count",
    "ДеньНедели": "dow", "День": "dom", "Месяц": "month", "Год": "year", "Сезонность": "season_class",
    "Сезонность_точн": "in_season", "Температура (°C)": "temp_c", "Давление (мм рт. ст.)": "pressure_mmhg",
    "Пуассон_распр": "is_poisson", "Медианный_лаг_в_днях": "median_lag_days", "Продано_правка": "sold_adj",
    "Смоделированные_заказы": "ordered_adj", "Заказы_правка": "ordered_adj", "Поступило_правка": "received_adj",
    "Остаток_правка": "stock_adj", "Продажи_7д_вперёд": "sold_next_7", "Предсказанные значения": "forecast_qty",
    "Прогноз": "forecast_qty", "Время_загрузки": "loaded_at",
}

# Labels used for missing generic names and consumer groups (stored values of the panel).
INN_UNKNOWN = "Не определено"
CONSUMER_GROUP_UNKNOWN = "Не определена"

# Season names as stored in the enriched layer: winter (Dec-Feb), spring (Mar-May),
# summer (Jun-Aug), autumn (Sep-Nov), and the class of pairs without a dominant season.
WINTER = "Зима"
SPRING = "Весна"
SUMMER = "Лето"
AUTUMN = "Осень"
NON_SEASONAL = "Несезонный"
SEASONS = [WINTER, SPRING, SUMMER, AUTUMN]

# A season dominates a pair when it holds at least this share of the pair's units sold.
SEASON_SHARE_THRESHOLD = 0.51
# Live assortment: a sale within this many days of the panel's last date, and more than this many units in total.
ACTIVE_WINDOW_DAYS = 365
MIN_TOTAL_SOLD = 6
# Dispersion class: Poisson when at least this share of days sell nothing, or |mean - var| / mean is within tolerance.
POISSON_ZERO_SHARE = 0.95
POISSON_TOLERANCE = 0.20
# Stock-out runs are cut into chunks of at most this many rows; delivery lag used when none was measured.
MAX_DEFICIT_CHUNK = 14
DEFAULT_LAG_DAYS = 2.0
# Forecast horizon in rows and the history windows of the features.
HORIZON = 7
FEATURE_WINDOWS = [3, 7, 21]
HOLDOUT_DAYS = 30
# Weather: local clock offset from UTC in hours, evening hours kept, hPa -> mmHg factor.
LOCAL_UTC_OFFSET_HOURS = 7
EVENING_HOURS = [17, 18, 19]
HPA_TO_MMHG = 0.750062
