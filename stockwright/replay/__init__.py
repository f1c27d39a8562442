"""Replay a log of interleaved request types so that each request sees the effects of all earlier ones.

Requests are processed in bulk using fixed-point iteration. Each pass computes the full history from
an *estimate* of the few facts that create circular dependencies between requests: which rows were
deleted, and which new orders hold the ids that later requests reference. That history yields a new
estimate, and both are recomputed until they converge. Since a request depends only on earlier ones,
each pass is correct for a longer prefix of the log, and the fixed point is exactly the result of
serial execution. Convergence usually takes two or three passes. A chain of orders, each accepted only
because the previous one was cancelled, is estimated as a whole. A wrong estimate within the chain can
add passes, which recompute only the affected products and days.

    slices     the requests in one slice of the log, and the stored rows they reference
    history    row lifetimes, and which cancellations, completions, inserts and updates succeed
    stock      stock and factory hours over time, which determine order acceptance
    deletions  which deletes target an unreferenced row
    passes     iterates the three steps above until convergence
    prices     point-in-time component costs per product
    effects    new order lines and all table changes
    outcomes   one result row per request
    ledgers    tracks the requests processed per output, so an interrupted replay can resume
    log        the replay job, which commits one slice at a time

Follow-ups reference rows by the request that created them, update order lines, and reuse freed ids:

    targets     keys and assigned ids for new rows, and the target row of each request
    follow_ups  the follow-up job, whose passes also estimate those targets
"""
