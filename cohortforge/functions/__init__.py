"""Column builders: the shared date, number and matching rules, and the eGFR equation."""
