"""Dashboard data: extracts, their dictionary-encoded export, and the panels for a selected slice.

Some dashboard metrics intentionally differ from the reports. The dashboard excludes orders without
items or a purchase timestamp, keeps items with unknown products or sellers, measures delivery time
in fractional days, and shows 0 where a report shows null.
"""
