"""Named jobs: each reads the tables it needs from a data folder and returns
its result as a DataFrame. Jobs that write (alert log, rejects, normalized
tables, the topic) write under the output root (see `authwatch.session`) and
return what they wrote, read back.
"""
