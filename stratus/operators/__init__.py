"""``DataFrame -> DataFrame`` steps: cleaning, flattening, aggregates, checks and audits."""
