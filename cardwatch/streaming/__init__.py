"""Structured Streaming jobs: impossible travel per arrival-time or event-time window.

Each window is evaluated on its own rows, as a sliding-window job over a card stream does: a pair
is reported once for every window holding both of its rows. Windows are epoch-aligned
``[k * slide, k * slide + size)``. Every micro-batch stores its rows and builds the windows that they
touch again, so alerts follow at once and rows may arrive in any order.
"""
