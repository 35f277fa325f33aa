"""Per-batch constants of the ingest path.

A batch's output lands under its processing (dt, hour) keyed by its
fingerprint; a later batch with the same fingerprint in the same hour
overwrites it, so a replayed batch replaces its own output instead of adding
to it.  The fingerprint and the overwrite rule are computed with the
partials, in :func:`changelake.plans.feed.ranked_batch_partials`.
"""

# SHA-1 of the empty string, cut to 16 hex digits: the fingerprint of a batch
# that kept no event.
EMPTY_BATCH_ID = "da39a3ee5e6b4b0d"
