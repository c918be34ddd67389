"""Column lists of the daily panel, the location table and the report stream.

These names are the data layout shared by the load, analysis, training and
scoring jobs.  Orders matter: tables are written in these orders.
"""

# The 39 daily measures of the 42-column fact layout, in layout order.
# The layout places ``tests_units`` (text) between ``tests_per_case`` and
# ``total_vaccinations``; it is kept out of this list because it is not numeric.
MEASURES_BEFORE_UNITS = [
    "total_cases", "new_cases", "new_cases_smoothed",
    "total_deaths", "new_deaths", "new_deaths_smoothed",
    "total_cases_per_million", "new_cases_per_million", "new_cases_smoothed_per_million",
    "total_deaths_per_million", "new_deaths_per_million", "new_deaths_smoothed_per_million",
    "reproduction_rate",
    "icu_patients", "icu_patients_per_million",
    "hosp_patients", "hosp_patients_per_million",
    "weekly_icu_admissions", "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions", "weekly_hosp_admissions_per_million",
    "total_tests", "new_tests", "total_tests_per_thousand", "new_tests_per_thousand",
    "new_tests_smoothed", "new_tests_smoothed_per_thousand",
    "positive_rate", "tests_per_case",
]
MEASURES_AFTER_UNITS = [
    "total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
    "new_vaccinations", "new_vaccinations_smoothed",
    "total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
    "new_vaccinations_smoothed_per_million", "stringency_index",
]
MEASURES = MEASURES_BEFORE_UNITS + MEASURES_AFTER_UNITS
UNITS = "tests_units"

# The 42-column fact layout: keys, 29 measures, the unit label, 10 measures.
FACT_LAYOUT = ["location", "date"] + MEASURES_BEFORE_UNITS + [UNITS] + MEASURES_AFTER_UNITS

# Static location attributes stored as doubles, in table order.
STATIC_ATTRIBUTES = [
    "population_density", "median_age", "aged_65_older", "aged_70_older",
    "gdp_per_capita", "extreme_poverty", "cardiovasc_death_rate",
    "diabetes_prevalence", "female_smokers", "male_smokers",
    "handwashing_facilities", "hospital_beds_per_thousand",
    "life_expectancy", "human_development_index",
]
# The 12 attributes used as model inputs, in modelling-frame order.
MODELLED_ATTRIBUTES = [
    "population", "population_density", "median_age", "aged_65_older",
    "aged_70_older", "gdp_per_capita", "cardiovasc_death_rate",
    "diabetes_prevalence", "handwashing_facilities",
    "hospital_beds_per_thousand", "life_expectancy", "human_development_index",
]
ENTITY_COLUMNS = ["location", "continent", "population"] + STATIC_ATTRIBUTES

# Measures carried by one report of the daily report stream, in payload order.
REPORT_MEASURES = [
    "total_cases", "new_cases", "total_deaths", "new_deaths",
    "reproduction_rate", "icu_patients", "hosp_patients", "new_tests",
    "total_tests", "positive_rate", "people_vaccinated", "new_vaccinations",
    "stringency_index",
]

# Derived ratio features: output name, numerator, denominator.
RATIOS = [
    ("daily_death_ratio", "new_deaths", "total_deaths"),
    ("total_cases/total_tests", "total_cases", "total_tests"),
    ("hosp_patient_ratio", "hosp_patients", "total_cases"),
    ("icu_patient_ratio", "icu_patients", "hosp_patients"),
]

# Daily feed keys that appeared later, outside the 42-column layout.  The
# loads always write them (NULL until a snapshot carries them), after the 39
# measures and before any other new key.
LATER_FEED_MEASURES = ["excess_mortality", "new_people_vaccinated_smoothed"]

ROLLING_FEATURE = "new_cases_avg_3g"
TARGET = "TARGET"

# Dates of the forecasting set-up: rows before TEST_START train the model,
# TEST_START <= date < FORECAST_START is the hold-out, and scoring covers
# FORECAST_START-independent ranges given by the caller.
TEST_START = "2022-04-01"
FORECAST_START = "2022-11-01"
