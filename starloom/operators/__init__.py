"""Generic DataFrame operators: cleaning, survivors, keys, lookups, audits."""
