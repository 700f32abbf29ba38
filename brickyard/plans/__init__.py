"""The sales warehouse: silver cleansing, the gold star schema, checks, reports and loads."""
