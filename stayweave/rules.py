"""Catalog business rules: normalization lookups, score scales and limits."""

from datetime import timedelta

# Lodging terms and their replacements in a name key, applied in order.
NAME_SYNONYMS = (
    ("khach san", "hotel"),
    ("nha nghi", "mini hotel"),
    ("nha dan", "home stay"),
)

# Letters with no Unicode decomposition that are typed as a plain "d".
STROKED_LETTER_REPLACEMENTS = (("đ", "d"), ("ð", "d"))

# Variant spellings of the two largest cities and their canonical forms, applied in order.
CITY_SPELLINGS = (("hanoi", "ha noi"), ("h chi minh", "ho chi minh"))

# Regex patterns for administrative titles, unit numbers and digits, stripped from addresses in one pass.
ADDRESS_NOISE = (
    "tinh ",
    " province",
    "thanh pho ",
    " district",
    r"khu vuc tp\. ",
    "city",
    " municipality",
    "s1-1516 ",
    "tp.",
    "[0-9]",
)

# Remove dashes within place names and treat periods as comma separators.
ADDRESS_PUNCTUATION = ((" -", ""), (".", ", "))

# Suffixes that may follow the province in an address: the country, two communes and a border village.
COUNTRY_MARKER = ", viet"
COMMUNE_MARKER = ", xa"
TRAILING_COMMUNES = (", xa trang bom", ", xa tam phuoc")
TRAILING_VILLAGE = ", phum banteai dek"

# Parenthesized text that qualifies a place name rather than giving an alternative name.
PLACE_QUALIFIERS = ("(tinh)", "(va vung lan can)", "(va vung phu can)", "()")

# Foreign locations whose listings are excluded.
FOREIGN_PLACES = ("trung quoc",)

# Default province-to-towns mapping, used when the sources have no alias table.
TOWNS_BY_PROVINCE = {
    "an giang": ("chau doc",),
    "ba ria vung tau": ("vung tau", "xa thang tam"),
    "bac kan": ("an ma",),
    "bac ninh": ("tu son",),
    "binh duong": ("vinh binh",),
    "binh thuan": ("ap thien phuoc", "huyen phu quy", "ap phu"),
    "can tho": ("ba se",),
    "dien bien": ("dien bien phu",),
    "dong nai": ("huyen long khanh",),
    "ha noi": ("gia lam pho",),
    "ho chi minh": ("tan tao",),
    "khanh hoa": ("cam lam", "nha trang"),
    "kien giang": ("phu quoc", "rach gia"),
    "lai chau": ("na ngo",),
    "lam dong": ("da lat", "blao klong ner", "ap da thien"),
    "lao cai": ("sa pa", "bac ha"),
    "nghe an": ("cua lo", "ban na ba", "dien chau"),
    "ninh binh": ("yen khe",),
    "ninh thuan": ("thon lac nghiep", "phan rang"),
    "quang nam": ("hoi an",),
    "quang tri": ("dong ha",),
    "son la": ("moc chau",),
    "thanh hoa": ("hoang hoa",),
    "vinh phuc": ("phuc yen", "ngoc quang"),
    "yen bai": ("lao san chay",),
}

# Towns that the legacy rules map incorrectly: one to a misspelled province, one to the wrong province.
LEGACY_TOWN_PROVINCES = {"phu quoc": "kien gian", "hoi an": "ninh binh"}

# Inclusive range of province IDs covered by the service.
SERVED_PROVINCE_IDS = (1, 63)

# Input columns of the service score, and the sentinel providers use for unknown values.
SERVICE_INPUTS = (
    "relax_spa",
    "relax_massage",
    "relax_outdoor_pool",
    "relax_sauna",
    "cleanliness_score",
    "meal_score",
)
UNKNOWN = -1

# Scale parameters of the two logistic scores, in service points and VND respectively.
SERVICE_SCALE = 30
PRICE_SCALE = 2_000_000

# Sentinel price string for hotels with no price from any provider.
NO_PRICE = "0"

# Hotels per result page, and the decimal precision used to compare ranks.
PAGE_SIZE = 5
RANK_DECIMALS = 6

# Catalog refresh interval, which is also how long a crawled price is considered current.
REFRESH_INTERVAL = timedelta(hours=48)
