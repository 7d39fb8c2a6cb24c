from mastline.cli import main

raise SystemExit(main())
