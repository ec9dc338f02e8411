"""Reports on *sales*: fact rows joined with their dimension attributes.

Load sales from a stored star schema with ``plans.facts.get_sales_from_star`` or from exports with
``plans.retail.read_sales``. Amounts are summed exactly to the cent, treating nulls as 0.
"""
