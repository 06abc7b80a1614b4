"""Entry point for `python -m fleetpulse` and for `spark-submit`."""

from fleetpulse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
