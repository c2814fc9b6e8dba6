"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Jobs that store tables write them to the warehouse folder resolved by
``ledgerlens.session.warehouse_dir`` unless a folder is passed explicitly.
"""
