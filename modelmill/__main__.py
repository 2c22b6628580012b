"""Run a job from the command line: `python -m modelmill --help`."""

from modelmill.cli import main

if __name__ == "__main__":
    main()
