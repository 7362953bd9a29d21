"""Query plans: reports, audits and write jobs composed from the operators."""
