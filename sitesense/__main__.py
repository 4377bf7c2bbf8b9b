"""``python -m sitesense PARAMS.json`` runs one batch job; see
:mod:`sitesense.plans.cli`."""

from sitesense.plans.cli import main

main()
