"""Default rules for seeding a new store, intended for US card statements.

There are no defaults for merchant category codes, towns, national chains or products; load your own.
"""

from __future__ import annotations

# Prefixes stripped before matching. A descriptor can have several, so they are applied in this order.
STRIP_PREFIXES = [
    "ABM-",
    "TCB*",
    "MED*",
    "FSP*",
    "ABC*",
    "TST*",
    "DD *DOORDASH ",
    "DD *",
    "POSH*",
    "AMZN",
    "TGT*",
    "TGT ",
    "WMT*",
    "WMT ",
    "COSTCO ",
    "SAFEWAY ",
    "TRADER JOE",
    "WHOLE FOODS ",
    "UBER *",
    "LYFT *",
]

# Prefixes stripped before a place lookup. Only the first match is removed.
LOOKUP_PREFIXES = [
    "ABM-",
    "TCB*",
    "MED*",
    "FSP*",
    "ABC*",
    "TST*",
    "DD *DOORDASH ",
    "DD *",
    "POSH*",
    "AMZN ",
    "AMZN",
    "TGT*",
    "TGT ",
    "WMT*",
    "WMT ",
    "SP ",
    "MS*",
    "SQ*",
    "SQ *",
    "UBER *",
    "LYFT *",
]

# Maps prefixes to brand names. A descriptor can have several, so they are applied in this order.
EXPAND_PREFIXES = {
    "ABM-": "",
    "TCB*": "",
    "MED*": "",
    "FSP*": "",
    "ABC*": "",
    "TST*": "",
    "DD *DOORDASH ": "DoorDash: ",
    "DD *": "",
    "POSH*": "",
    "AMZN": "Amazon ",
    "TGT*": "Target ",
    "TGT ": "Target ",
    "WMT*": "Walmart ",
    "WMT ": "Walmart ",
    "COSTCO ": "Costco ",
    "SAFEWAY ": "Safeway ",
    "TRADER JOE": "Trader Joe",
    "WHOLE FOODS ": "Whole Foods ",
    "UBER *": "Uber ",
    "LYFT *": "Lyft ",
    "SQ *": "Square ",
    "SP *": "Stripe ",
    "PYPL *": "PayPal ",
    "GOOG *": "Google ",
    "APPL *": "Apple ",
    "MSFT *": "Microsoft ",
    "NETFLIX *": "Netflix ",
    "SPOTIFY *": "Spotify ",
    "AIRBNB *": "Airbnb ",
    "HILTON *": "Hilton ",
    "MARRIOTT *": "Marriott ",
    "HYATT *": "Hyatt ",
    "IHG *": "IHG ",
    "DELTA *": "Delta ",
    "UNITED ": "United ",
    "AMERICAN ": "American ",
    "SOUTHWEST ": "Southwest ",
    "ALASKA ": "Alaska ",
    "JETBLUE ": "JetBlue ",
    "SPIRIT ": "Spirit ",
    "FRONTIER ": "Frontier ",
}

# Leading tokens that identify a card processor.
PROCESSORS = [
    "ABC",
    "ABM",
    "DD",
    "FSP",
    "MED",
    "MS",
    "POS",
    "POSH",
    "PYPL",
    "SP",
    "SQ",
    "TCB",
    "TST",
]

# Department headers on grocery receipts.
DEPARTMENTS = [
    "BULK",
    "HERBS",
    "PACKAGED",
    "PRODUCE",
    "REFRIGERATED",
    "FROZEN",
    "CHEESE",
    "BAKERY",
    "BATH AND BODY",
]

# Maps the bank's spending categories to merchant directory categories.
CATEGORIES = {
    "FOOD_AND_DRINK": "restaurant",
    "GENERAL_MERCHANDISE": "retail",
    "TRANSPORTATION": "transport",
    "GENERAL_SERVICES": "service",
    "ENTERTAINMENT": "entertainment",
    "MEDICAL": "medical",
    "HOME_IMPROVEMENT": "home",
    "PERSONAL_CARE": "personal_care",
    "INCOME": "income",
    "TRAVEL": "travel",
    "GOVERNMENT_AND_NON_PROFIT": "government",
    "RENT_AND_UTILITIES": "housing",
    "TRANSFER_IN": "transfer",
    "TRANSFER_OUT": "transfer",
    "LOAN_PAYMENTS": "finance",
    "LOAN_DISBURSEMENTS": "finance",
    "BANK_FEES": "finance",
}

# Maps the place service's types to merchant directory categories.
PLACE_TYPES = {
    "restaurant": "restaurant",
    "cafe": "cafe",
    "bar": "bar",
    "bakery": "bakery",
    "meal_delivery": "delivery",
    "meal_takeaway": "takeaway",
    "grocery_or_supermarket": "grocery",
    "supermarket": "supermarket",
    "convenience_store": "convenience",
    "clothing_store": "retail",
    "shoe_store": "retail",
    "department_store": "retail",
    "shopping_mall": "retail",
    "book_store": "retail",
    "electronics_store": "retail",
    "furniture_store": "retail",
    "hardware_store": "retail",
    "home_goods_store": "retail",
    "jewelry_store": "retail",
    "beauty_salon": "personal_care",
    "hair_care": "personal_care",
    "spa": "personal_care",
    "gym": "personal_care",
    "hospital": "medical",
    "doctor": "medical",
    "pharmacy": "medical",
    "dentist": "medical",
    "veterinary_care": "medical",
    "gas_station": "transport",
    "car_repair": "transport",
    "car_wash": "transport",
    "parking": "transport",
    "subway_station": "transport",
    "train_station": "transport",
    "lodging": "travel",
    "hotel": "travel",
    "movie_theater": "entertainment",
    "night_club": "entertainment",
    "amusement_park": "entertainment",
    "museum": "entertainment",
    "art_gallery": "entertainment",
    "bowling_alley": "entertainment",
    "bank": "bank_fees",
    "atm": "bank_fees",
}

STARTER_RULES: dict[str, dict[str, str | None]] = {
    "strip_prefix": dict.fromkeys(STRIP_PREFIXES),
    "lookup_prefix": dict.fromkeys(LOOKUP_PREFIXES),
    "expand_prefix": EXPAND_PREFIXES,
    "processor": dict.fromkeys(PROCESSORS),
    "department": dict.fromkeys(DEPARTMENTS),
    "category": CATEGORIES,
    "place_type": PLACE_TYPES,
}
