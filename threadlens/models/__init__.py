"""Models of site data. Predictive models train only on the years before ``cutoff_year``."""

CUTOFF_YEAR = 2022
