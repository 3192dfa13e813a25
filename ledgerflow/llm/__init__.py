"""Jobs that prepare text corpora for training language models.

Every job takes DataFrames and plain parameters and returns a lazy DataFrame.
Inputs may hold NULLs, repeated rows and further columns; each job states what
it makes of them.
"""
