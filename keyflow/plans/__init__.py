"""Named jobs: each reads tables from a folder and returns its result DataFrame.

Every job function takes ``(spark, folder)``; the operator it wraps takes
DataFrames and parameters, so the same logic runs on other inputs and, where
it has a stream form, on streams.
"""
