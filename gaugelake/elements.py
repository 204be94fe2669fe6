"""The weather elements that the lakehouse tracks."""

# Daily maximum and minimum temperature, reported in tenths of a degree Celsius.
TMAX, TMIN = "TMAX", "TMIN"
# Precipitation, reported in tenths of a millimetre, and snowfall, reported in millimetres.
PRCP, SNOW = "PRCP", "SNOW"

TEMPERATURES = (TMAX, TMIN)
PRECIPITATION = (PRCP, SNOW)
TRACKED = TEMPERATURES + PRECIPITATION

# Physically plausible minimum and maximum for each element, in reported units.
PLAUSIBLE_RANGE = {
    TMAX: (-900, 600),
    TMIN: (-900, 600),
    PRCP: (0, 20000),
    SNOW: (0, 2500),
}

# A wet day has at least one millimetre of precipitation.
WET_DAY_TENTHS = 10
