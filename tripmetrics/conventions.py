"""Labels, units and thresholds shared by the stored tables and their consumers."""

# Kilometres per mile, at the precision used for published distances.
KM_PER_MILE = 1.60934

# Labels for the meter's payment codes. Unknown and null codes map to OTHER_PAYMENT.
CARD = "tarjeta"
CASH = "efectivo"
PAYMENT_LABELS = {1: CARD, 2: CASH}
OTHER_PAYMENT = "app"

# Weekday names as published, Monday (day 0) first. The weekend starts on day 5.
DAY_NAMES = ("Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo")
FIRST_WEEKEND_DAY = 5

# Zone name for endpoints that match no zone, and the priority that marks airport bounding boxes.
UNKNOWN_ZONE = "Desconocida"
AIRPORT_PRIORITY = 1

# The city's bounding box in degrees: minimum inclusive, maximum exclusive.
CITY_LONGITUDES = (-74.25, -73.70)
CITY_LATITUDES = (40.50, 40.92)

# Maximum valid trip duration.
MAX_TRIP_MINUTES = 180

# Cleaning keeps values above these limits, but rates and model fits exclude them as meter errors.
MAX_PLAUSIBLE_KM = 200
MAX_PLAUSIBLE_FARE = 500

# Trip endpoints and the raw location id column for each.
TRIP_ENDPOINTS = ("pickup", "dropoff")
LOCATION_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
ROUTE_COLUMNS = tuple(LOCATION_COLUMNS.values())

# Default target database for published collections.
DEFAULT_DATABASE = "tripmetrics"
