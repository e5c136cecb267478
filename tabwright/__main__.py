from tabwright.cli import main

raise SystemExit(main())
