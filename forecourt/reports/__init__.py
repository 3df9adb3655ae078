"""Reports for data stewards, finance, the showroom and the workshop.

Each report is a job that takes (spark, data_dir). Pass the `out_dir` of a built warehouse to read its persisted marts.
"""
