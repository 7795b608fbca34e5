"""matchscope: segment, featurize and profile match telemetry with Spark.

The library cuts each match of a keyed event log into labelled time windows
(first objectives and team fights), joins those windows to events and periodic
participant snapshots to build a feature table, standardizes the features, fits
archetypal profiles with a distributed algorithm and ranks the windows those
profiles explain worst.  Every operator is a DataFrame -> DataFrame function so
Catalyst plans the work; Python runs only inside Arrow-batched tasks where the
archetype solver needs small dense linear algebra.
"""

__version__ = "0.1.0"
