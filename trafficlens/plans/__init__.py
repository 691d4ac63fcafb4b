"""Whole jobs, each a function of a session and the folder that holds the site's tables.

Beside a module of jobs lies a ``*_sql`` module that states the same results in plain DuckDB SQL.
The tests hold each job against that statement.
"""
