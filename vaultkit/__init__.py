"""vaultkit: Data Vault warehousing on Spark.

Land JSON Lines feeds as semi-structured documents, type them, build hubs,
links and historised satellites, derive numbered type-2 dimensions, validity
intervals and point-in-time bridges, and report facts against the dimension
versions that were valid when they happened.
"""

from vaultkit.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
