"""Star schema: surrogate-key dimensions, a fact table with referential integrity, and incremental maintenance."""
