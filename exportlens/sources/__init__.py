"""Where data comes from: CSV drop files, delivery logs, loaded tables, JDBC."""

from exportlens.sources.drops import (first_available, locate_first_available, read_csv_table,
                                      scan_first_available)
from exportlens.sources.tables import loaded_customers, loaded_orders, read_table

__all__ = ["first_available", "loaded_customers", "loaded_orders", "locate_first_available",
           "read_csv_table", "read_table", "scan_first_available"]
