"""PySpark jobs for a CRM and energy-trading data lake: feeds, current state, star schema and profiles."""
