from wickwork.cli import main

raise SystemExit(main())
