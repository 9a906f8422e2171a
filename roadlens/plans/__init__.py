"""Reports and jobs composed from the operators.

Report functions take the processed incidents DataFrame (see
:func:`roadlens.plans.incidents.clean_incidents`) and return the report as a
DataFrame; jobs read and write tables.
"""
