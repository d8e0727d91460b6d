"""The reporting mart: master rows are staged, validated, cleaned and loaded into natural-key dimensions."""
