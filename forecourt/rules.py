"""Business rules for the warehouse: value mappings, accepted values, deduplication keys and tolerances."""

from datetime import date

# Default as-of date for jobs. A fixed date keeps reruns deterministic.
AS_OF = date(2026, 1, 1)

# The only status that counts as revenue. Statuses are never cleaned, so it is compared exactly.
COMPLETED = "completed"

# Maps the full name of each state the dealer group operates in to its postal abbreviation.
STATE_CODES = {
    "california": "CA",
    "texas": "TX",
    "new york": "NY",
    "florida": "FL",
    "washington": "WA",
    "illinois": "IL",
    "colorado": "CO",
    "arizona": "AZ",
}

# Known lowercase spelling variants mapped to their canonical values.
MAKE_ALIASES = {"toyota": "Toyota", "toyata": "Toyota"}
CHANNEL_FIXES = {"referal": "referral"}
FINANCING_FIXES = {"leasee": "lease"}

# Accepted values for each categorical column after cleaning.
TITLE_STATUSES = ("clean", "salvage", "rebuilt")
FINANCING_TYPES = ("cash", "finance", "lease")
LEAD_CHANNELS = ("web", "walk-in", "referral", "phone", "third_party_site")
LINE_TYPES = ("part", "labor")

# Plausible customer age range, in calendar years.
MIN_AGE = 16
MAX_AGE = 100

# Deduplication keys, compared before any cleaning, that identify a record re-entered under a new id.
CUSTOMER_DEDUP_KEY = (
    "first_name",
    "last_name",
    "phone",
    "address",
    "city",
    "state",
    "zip",
    "date_of_birth",
)
VEHICLE_DEDUP_KEY = (
    "vin",
    "make",
    "model",
    "model_year",
    "acquisition_date",
    "dealership_id",
)
SALE_DEDUP_KEY = ("vehicle_id", "customer_id", "sale_date")

# Match key, compared after cleaning, that identifies likely duplicate customers.
CUSTOMER_CONTACT_KEY = ("phone", "address", "city", "zip")

# Exact-match rules treat a contact value as a placeholder when more than this many records share it.
MAX_GENUINE_HOLDERS = 20

# Inclusive reconciliation tolerances: an order total against its line items, and payments against a bill.
TOTAL_TOLERANCE = 0.01
PAYMENT_TOLERANCE = 50.00
