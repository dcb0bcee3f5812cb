"""The analyses: functions from star DataFrames to result DataFrames.

Each module also carries, as constants beside the code, DuckDB SQL over the
same tables that states what each analysis returns; the tests run both and
compare them.
"""
