"""adreg: Spark jobs for a versioned, region-split national address register.

The register arrives as XML dumps (dictionaries at the root, entities in region
folders) plus update dumps. adreg loads them into typed, region-partitioned
tables, takes as-of-date snapshots of attribute versions, rolls house postcodes
up the administrative tree, attaches classifier codes, and publishes postal
directories of streets and houses. Every job is a DataFrame plan; nothing is
collected to the driver.
"""

from adreg.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
