"""Jobs that update the tables by applying logged requests in bulk.

Each job is equivalent to applying its requests sequentially in `seq` order, and a rejected request
has no effect. See `runner` for how results are stored and why reruns are idempotent.
"""
