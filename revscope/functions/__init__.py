"""Column builders that stay inside the JVM.

* ``columns``  -- missing-value tests, rounding, UTC days, three year rules.
* ``literals`` -- decoders for vote pairs, category lists, related dicts and
  sales ranks written as Python-literal text.
"""
