"""Batch job entry points that chain operators, write the results to an output directory and report on them."""
