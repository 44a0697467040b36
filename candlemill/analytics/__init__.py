"""Analytics over the stored price history.

Every function expects stored rows that are unique by symbol and date, and uses only those with a
non-null key and a finite, positive close. "Previous" and "last n" are row offsets within a symbol's
bars, regardless of calendar gaps.
"""
