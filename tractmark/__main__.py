from tractmark.cli import main

raise SystemExit(main())
