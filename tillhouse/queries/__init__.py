"""Query entry points for every job and report. Each takes (spark, root) and returns a DataFrame.

``root`` is a warehouse directory, which queries never modify. Jobs that write data run as trial
loads: they use sandboxed clones of their tables and a fixed load time, and the result is read back
from their output. Where a result can be expressed in plain SQL, ``sql/<query>.sql`` holds the
DuckDB equivalent.
"""
