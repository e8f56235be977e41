"""DataFrame -> DataFrame steps of the study, built from Spark's own expressions.

batches     latest file of each delivery batch
geography   zone to area, coverage of the mobility areas
mobility    the prepared mobility index
rollups     daily area roll-up and the totals derived from it
matching    outage days, current and baseline periods, matched change
comparison  tap change beside the index, distance scores, extreme days
quality     calendar gaps, zero days, value lists, extents, profiles
kinds       types of zones by the hours people travel
sieve       which keys of a large table several owners share
series      long tables, value ranks, rank trend, weekday runs
"""
