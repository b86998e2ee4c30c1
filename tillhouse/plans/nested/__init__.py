"""Reporting and maintenance jobs for nested region objects (region > stores > sale lines).

Positions are array positions within a stored row. If a table splits large regions across several
rows, results that include positions also include the row's ``part_no``.
"""
