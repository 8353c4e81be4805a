"""DataFrame-to-DataFrame transformations. Operators do not handle storage paths or publish output.

Arguments follow a naming convention: `history` may contain multiple records per build, distinguished by
`line_id`; `builds` has one row per build; `details` has one row per fetch.
"""
