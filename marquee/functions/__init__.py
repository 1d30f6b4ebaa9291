"""Column expressions: JSON lists, dates, list and text flags, numeric helpers
and distribution tails. Each builder returns a ``Column`` that stays inside
whole-stage code generation, except the tail functions, which run as small
Arrow-batched helpers on already aggregated rows."""
