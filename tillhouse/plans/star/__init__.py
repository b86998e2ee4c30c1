"""Reports on the star schema: a sales fact table with calendar, product and store dimensions.

Unless stated otherwise, reports include every fact row, even duplicates. Names are compared
exactly, null forms its own group, and a sum ignores nulls and is null if no values remain.
"""
