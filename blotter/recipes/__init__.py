"""Usage examples: one small query on the police tables for each building block.

Use them as templates for new jobs, or to preview the effect of a single rule on the data.
Each takes ``(spark, data_dir)`` and processes its full input.
"""
